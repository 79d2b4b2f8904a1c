"""Search for credentials with a ledger of what has been scanned.

Texts are addressed by their SHA-256 digest.  The ledger remembers which rule was applied
to which digest and what it found, so a text that is copied, moved or seen again is not
scanned twice, and a changed rule is applied to old texts once.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import Window
from pyspark.sql import functions as F

from cropspark.llm.common import new_folder, whole_row


class Rule(NamedTuple):
    """A kind of secret: a regular expression and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self):
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


#: A private key up to its END line.  Without one it goes on over headers, long base64 runs and a last, shorter
#: line of base64.  Line ends may be escaped, as in JSON.
_LINE_END = r"(?=[\x20\t]*+(?:\\[nr]|[\r\n]|\z))"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\\[nr]|\s)*+(?:(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\r\n])*+"
    r"|[A-Za-z0-9+/]{40,}+=*+|[A-Za-z0-9+/]{16,}+=*+" + _LINE_END + r"))*+"
    r"(?:(?:\\r|\r)?+(?:\\n|\n)[\x20\t]*+[A-Za-z0-9+/]++=*+" + _LINE_END + r")?+)"
)

#: A run of [0-9a-f] or [A-Z0-9] is matched whole, so its least length can stand in the pattern.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/:@]{3,}+@"),
)

LEDGER = "digest string, rule string, start long, end long"

#: Setting that names the folder of a ledger to keep between runs.
LEDGER_CONF = "spark.cropspark.secretLedger"


def ledger_folder(spark):
    """The ledger that the session names, which spares texts of earlier runs, else a new one for this run."""
    return spark.conf.get(LEDGER_CONF, None) or new_folder(spark, "secret-ledger")


def _digest(text):
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule):
    """Per match the text before it, the match and the group that must be long enough, as lengths."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    lengths = F.transform(F.filter(parts, lambda x: x["match"].isNotNull()),
                          lambda x: F.struct(F.length(x["before"]).alias("before"), F.length(x["match"]).alias("match"),
                                             (F.length(x["value"]) >= rule.least).alias("holds")))
    return F.when(text.rlike(rule.pattern), lengths)


def update_ledger(texts, ledger, rules=RULES):
    """Apply ``rules`` to the texts (column ``text``) for which ``ledger`` lacks them.

    ``ledger`` is a folder; it is made if missing, and otherwise only appended to.  A row
    is a span found, in characters with the end exclusive; a row without a span says that
    the rule was applied.  A null text counts as empty.  Returns the whole ledger.
    """
    spark = texts.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = (spark.read.schema(LEDGER).parquet(ledger).groupBy("digest")
             .agg(F.collect_set("rule").alias("applied")))
    blobs = texts.select(_digest(F.col("text")).alias("digest"), "text").groupBy("digest").agg(F.first("text").alias("text"))
    pending = (blobs.join(known, "digest", "left")
               .withColumn("applied", F.coalesce("applied", F.array().cast("array<string>"))))
    scans = F.array(*(F.when(~F.array_contains("applied", rule.version),
                             F.struct(F.lit(rule.version).alias("rule"), _matches(rule).alias("found")))
                      for rule in rules))
    spans = (pending.select("digest", F.explode(F.filter(scans, lambda x: x.isNotNull())).alias("scan"))
             .select("digest", "scan.rule", F.posexplode_outer("scan.found").alias("place", "found")))
    so_far = Window.partitionBy("digest", "rule").orderBy("place")
    end = F.sum(F.col("found.before") + F.col("found.match")).over(so_far)
    (spans.withColumn("end", end)
     .select("digest", "rule", F.when(F.col("found.holds"), F.col("end") - F.col("found.match")).alias("start"),
             F.when(F.col("found.holds"), F.col("end")).alias("end"))
     .write.mode("append").parquet(ledger))
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(docs, ledger, rules=RULES):
    """Spans of secrets in each row of ``docs`` (doc_id, text), looked up in an updated ledger.

    Returns doc_id, ``digest`` and ``spans``: an array of (start, rule_no, end, kind) in
    order, empty if nothing was found.
    """
    listed = docs.sparkSession.createDataFrame(
        [(rule.version, i, rule.kind) for i, rule in enumerate(rules)], "rule string, rule_no int, kind string")
    found = (update_ledger(docs.select("text"), ledger, rules).where("start is not null")
             .join(F.broadcast(listed), "rule").groupBy("digest")
             .agg(F.array_sort(F.collect_set(F.struct("start", "rule_no", "end", "kind"))).alias("spans")))
    return (docs.select("doc_id", _digest(F.col("text")).alias("digest")).join(found, "digest", "left")
            .select("doc_id", "digest", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")))


def span_list(spans):
    """An array of spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask_secrets(docs, ledger, rules=RULES, mask="[secret]"):
    """``docs`` with each secret in ``text`` replaced by ``mask``; rows and columns stay.

    Overlapping spans are masked together.
    """
    found = (find_secrets(docs, ledger, rules).where(F.size("spans") > 0)
             .select("digest", "spans").dropDuplicates(["digest"]))
    text, spans = F.col("row.text"), F.col("spans")

    def piece(span, i):
        past = F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda x: x["end"])), F.lit(0))
        return F.when(span["start"] >= past, F.concat(
            F.substr(text, (past + 1).cast("int"), (span["start"] - past).cast("int")), F.lit(mask))).otherwise("")

    tail = F.substr(text, (F.array_max(F.transform(spans, lambda x: x["end"])) + 1).cast("int"))
    masked = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(F.transform(spans, piece), ""), tail))
    rows = docs.select(whole_row(docs), _digest(F.col("text")).alias("digest")).join(found, "digest", "left")
    return rows.select(*(masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
