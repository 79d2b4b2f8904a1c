"""The history of saved annual reports, and the yield model fitted on it."""

from ..operators.regression import COEF_COLUMNS
from ..session import path_join, store_root
from ..sources.reports import report_history, report_rejects
from ..sources.tables import read_table
from ..sources.versions import write_table
from .models import MODELS, fit_model


def import_saved_reports(spark, root, store=None):
    """One row per site and year from saved annual reports under old or new column names.

    Reports that lack a column are stored with its name as table ``report_rejects``.
    """
    reports = read_table(spark, root, "saved_reports")
    write_table(report_rejects(reports), path_join(store or store_root(spark, root), "report_rejects"))
    return report_history(reports)


def saved_report_model(spark, root):
    """Coefficients of the peak yield model on the saved reports, without any pixels."""
    history = report_history(read_table(spark, root, "saved_reports"))
    return fit_model(history, MODELS["peak_model"]).coefficients().select(*COEF_COLUMNS)
