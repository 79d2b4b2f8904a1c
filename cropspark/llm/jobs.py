"""Jobs over the tables of a corpus folder; each takes (spark, root) and returns a DataFrame."""

from pyspark.sql import functions as F

from cropspark.llm.common import new_folder, read
from cropspark.llm.decontamination import contained_items
from cropspark.llm.encoding import tokenizer_spec
from cropspark.llm.minhash import similar_documents
from cropspark.llm.packing import pack_documents
from cropspark.llm.periodic_runs import collapse_runs
from cropspark.llm.quality_net import held_out, score_documents, train
from cropspark.llm.quality_rules import judge_quality
from cropspark.llm.repeats import without_repeats
from cropspark.llm.secrets import BASE_RULES, find_secrets, ledger_folder, span_list
from cropspark.llm.section_tokens import section_token_counts
from cropspark.llm.simhash import near_duplicates
from cropspark.llm.token_files import read_token_files, write_token_files
from cropspark.llm.warc import read_archive, write_archive


def packed_sequences(spark, root):
    """Pieces of all documents with their places in sequences of 1,024 tokens and a digest of their ids."""
    pieces = pack_documents(read(spark, root, "documents"), tokenizer_spec(), capacity=1024, end_id=2)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_file_digest(spark, root):
    """Write all documents as token-id files and describe each document as read back."""
    folder = new_folder(spark, "token-files")
    write_token_files(read(spark, root, "documents"), folder, tokenizer_spec(), end_id=2)
    return read_token_files(spark, folder)


def line_token_counts(spark, root):
    """Tokens of every line of all documents, from one encoding of each document."""
    return section_token_counts(read(spark, root, "documents"), tokenizer_spec())


def near_duplicate_groups(spark, root):
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, root, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", "fingerprint", "component_id")


def similar_document_groups(spark, root):
    """Groups of documents that share at least 80 % of their word pairs; the first of each is kept."""
    found = similar_documents(read(spark, root, "documents"), shingle_words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark, root):
    """Benchmark items that documents contain, with the share of the item found."""
    found = contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def secret_spans(spark, root):
    """Secrets in every document: counts, a digest of the base kinds and all spans."""
    found = find_secrets(read(spark, root, "documents"), ledger_folder(spark))
    base = F.filter("spans", lambda x: x["rule_no"] < len(BASE_RULES))

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(rule.kind) for rule in BASE_RULES), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


def ruled_quality(spark, root):
    """Text statistics of every document and whether base and learned rules keep it."""
    return judge_quality(read(spark, root, "documents"), read(spark, root, "labels")).drop(
        "n_lines", "n_capitals", "n_exclamations", "n_digits")


def archived_pages(spark, root):
    """Write all pages to a web archive and describe each record as read back."""
    folder = new_folder(spark, "web-archive")
    write_archive(read(spark, root, "pages"), folder)
    return read_archive(spark, folder).drop("header", "payload", "record")


def scored_quality(spark, root):
    """Quality score of every document by a network trained on labels that are not held out."""
    docs = read(spark, root, "documents")
    scores = score_documents(docs.select("doc_id", "text"), train(docs, read(spark, root, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passages(spark, root):
    """Words of every document that repeat passages of earlier ones, and a digest of the rest."""
    cleaned = without_repeats(read(spark, root, "documents"), width=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def periodic_run_digest(docs):
    """Periodic runs of every row of ``docs`` (doc_id, text): their number, the longest and digests.

    ``exponent_milli`` is the length of the longest run over its period, in thousandths.
    """
    found = collapse_runs(docs, least=12)
    longest = F.array_min(F.transform("runs", lambda x: F.struct(
        (-x["length"]).alias("less"), x["start"].alias("start"), x["period"].alias("period"))))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
