"""Sources and sinks: declared-schema readers, yield and export parsers, writers."""
