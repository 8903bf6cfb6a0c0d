"""Quality rules on documents, and removal of lines that many documents of one host share.

A navigation bar or a legal footer is good text in one document and noise in ten thousand. The
rule hashes every normalised line, counts the different documents of a host that hold it, takes
out the lines above the limit, and rejects documents of which little is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once
from tessera.llm.tables import WORD_GAP, table, texts
from tessera.session import checkpoint

# Lines differ for a reader when letters differ; case, digits and punctuation don't count.
_LINE_NOISE = r"[\\s\\d\\p{Punct}]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Characters of a normalised line from which different authors hardly write the same by chance.
LONG_LINE = 30


def _rows(docs: DataFrame) -> DataFrame:
    return texts(docs, F.coalesce(F.col("source"), F.lit("")).alias("host")).withColumn(
        "text_key", F.xxhash64("text"))


def document_rules(docs: DataFrame) -> DataFrame:
    """Counts of each text and ``base_failed``: under 50 words, or over half of the words in
    three-word windows that the text repeats. A null text has no words."""
    words = with_once(_rows(docs), F.array_remove(F.split("text", WORD_GAP), ""), "words")
    counted = words.select(
        "doc_id", "host", "text_key", "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.expr(f"transform(filter(split(text, '\\n'), l -> l rlike '[^ \\\\t-\\\\r]'), l -> xxhash64(l))").alias("lines"),
        # bits that hold a word's position; the window's hash takes the others
        F.expr("cast(ceil(log2(size(words) + 2)) as int)").alias("bits"))
    windows = with_once(counted, F.expr("""
        sort_array(transform(if(n_words > 2, sequence(0, cast(n_words as int) - 3), array()),
            i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | cast(i as bigint)))"""),
        "windows").drop("words")
    repeated = with_once(windows, F.expr("""
        sort_array(array_compact(transform(windows, (w, i) -> if(
            (i > 0 and shiftright(w, bits) = shiftright(windows[greatest(i - 1, 0)], bits))
            or (i + 1 < size(windows) and shiftright(w, bits) = shiftright(windows[least(i + 1, size(windows) - 1)], bits)),
            w & (shiftleft(1L, bits) - 1), null))))"""), "repeated").drop("windows")
    # windows at sorted starts p cover min(3, distance to the next start) new words each
    return repeated.select(
        "doc_id", "host", "text_key", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr("""aggregate(repeated, named_struct('n', 0L, 'end', 0L), (s, p) -> named_struct(
            'n', s.n + p + 3 - greatest(p, s.end), 'end', p + 3), s -> s.n)""").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                 | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per document line with a letter: ``host, text_key, doc_id, line_key,
    words, long``."""
    lines = _rows(docs).select("doc_id", "host", "text_key", F.explode(F.split("text", "\n")).alias("line"))
    keyed = with_once(lines, F.trim(F.lower(F.regexp_replace("line", _LINE_NOISE.replace("\\\\", "\\"), " "))), "plain")
    return keyed.where("plain != ''").select(
        "doc_id", "host", "text_key", F.xxhash64("plain").alias("line_key"),
        F.size(F.array_remove(F.split("line", WORD_GAP), "")).alias("words"),
        (F.length("plain") >= LONG_LINE).alias("long"))


def shared_lines(docs: DataFrame, min_documents: int = 20, host_share: float = 0.02) -> DataFrame:
    """Lines that more than ``min_documents`` different documents of a host hold. Short lines also
    repeat by chance, the more often the larger the host: they must stand in more than ``host_share``
    of its different documents, too. Exact copies of a document count once, so a text that was
    delivered often doesn't condemn its own lines."""
    per_line = (document_lines(docs).groupBy("host", "line_key")
                .agg(F.countDistinct("text_key").alias("documents"), F.max("long").alias("long"))
                .where(F.col("documents") > min_documents))
    hosts = _rows(docs).groupBy("host").agg(F.countDistinct("text_key").alias("host_documents"))
    return (per_line.join(hosts, "host")
            .where(F.col("long") | (F.col("documents") > F.col("host_documents") * host_share))
            .select("host", "line_key", "documents"))


def line_frequency_filter(docs: DataFrame, min_documents: int = 20, host_share: float = 0.02,
                          min_left: float = 0.5) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id, text, source``) by its counts and shared lines.

    ``kept`` is false for rows that fail the base rules and for depleted ones: after the shared
    lines are taken out, less than ``min_left`` of the words remains. ``n_removed_words`` says how
    many words those lines hold. A null host counts as one host of its own; repeated rows are
    judged alike; an empty table gives no rows.
    """
    # The list of shared lines is written first: its size is then known to the join below.
    shared = checkpoint(shared_lines(docs, min_documents, host_share), "shared-lines")
    removed = (document_lines(docs).join(shared, ["host", "line_key"])
               .groupBy("doc_id", "host", "text_key", "line_key").agg(F.sum("words").alias("words"), F.count("*").alias("copies"))
               .groupBy("doc_id", "host", "text_key").agg(F.sum("words").alias("n_removed_words")))
    judged = document_rules(docs)
    same = [judged[c].eqNullSafe(removed[c]) for c in ("doc_id", "host", "text_key")]
    left = F.col("n_words") - F.least(F.coalesce("n_removed_words", F.lit(0)), F.col("n_words"))
    return (judged.join(removed, same, "left")
            .select(judged["doc_id"], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (left >= min_left * F.col("n_words"))).alias("kept"),
                    (F.col("n_words") - left).alias("n_removed_words")))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return line_frequency_filter(table(spark, data_dir, "documents"))
