"""Catalog linkage jobs: parse two catalogs and known matches, score pairs by TF-IDF cosine,
and measure how well a score threshold recovers the known matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linkage as ops
from tessera.session import checkpoint, work_path
from tessera.sources.catalog import catalog_prices, catalog_records, catalog_title, match_pairs, parse_match_lines, parse_product_lines
from tessera.sources.quarantine import write_by_status
from tessera.sources.tables import read_table


def _records(spark, data_dir) -> DataFrame:
    return catalog_records(parse_product_lines(read_table(spark, data_dir, "product_lines")))


def _matches(spark, data_dir) -> DataFrame:
    return match_pairs(parse_match_lines(read_table(spark, data_dir, "match_lines")))


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The titles of both records of every known match between the catalogs."""
    parsed = parse_product_lines(read_table(spark, data_dir, "product_lines"))
    titles = (parsed.where(F.col("status") == "valid").withColumn("title", catalog_title(F.col("line")))
                    .groupBy("catalog", "id").agg(F.min(F.struct("line_id", "text", "title")).alias("_b")))
    side = lambda name: titles.where(F.col("catalog") == name).select(
        F.col("id").alias(f"{name}_id"), F.col("_b.title").alias(f"{name}_text"))
    return _matches(spark, data_dir).join(side("left"), "left_id").join(side("right"), "right_id")


def ingest_catalogs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write parsed catalog lines by status (valid, header, rejected) and the record table."""
    path = path or work_path(spark, "catalog_ingest")
    parsed = parse_product_lines(read_table(spark, data_dir, "product_lines"))
    catalog_records(write_by_status(parsed, f"{path}/lines")).write.parquet(f"{path}/records")
    return spark.read.parquet(f"{path}/records").select("catalog", "id", "text", "line_id")


def ingest_matches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or work_path(spark, "match_ingest")
    parsed = parse_match_lines(read_table(spark, data_dir, "match_lines"))
    match_pairs(write_by_status(parsed, f"{path}/lines")).write.parquet(f"{path}/pairs")
    return spark.read.parquet(f"{path}/pairs")


@dataclass
class Linkage:
    """The stages of one linkage run; ``tokens`` is materialized once and reused."""
    tokens: DataFrame
    matches: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.tokens.select("catalog", "id")

    def idf(self) -> DataFrame:
        return ops.inverse_doc_frequency(self.tokens)

    def weights(self) -> DataFrame:
        return ops.tfidf_weights(ops.term_frequency(self.tokens), self.idf())

    def norms(self, weights: DataFrame | None = None) -> DataFrame:
        return ops.record_norms(self.records, self.weights() if weights is None else weights)

    def similar(self, mark_known: bool = False) -> DataFrame:
        """Scores of all pairs that share a token; ``mark_known`` adds whether a pair is a known match."""
        w = self.weights()
        return ops.similarity_join(w, ops.record_norms(self.records, w), matches=self.matches if mark_known else None)


def linkage(spark: SparkSession, data_dir: str, ingest: bool = False) -> Linkage:
    """Build the tokenized catalogs (and known matches); ``ingest`` writes the parsed and
    quarantined lines first, as a production run does."""
    if ingest:
        records, matches = ingest_catalogs(spark, data_dir), ingest_matches(spark, data_dir)
    else:
        records, matches = _records(spark, data_dir), _matches(spark, data_dir)
    tokens = checkpoint(ops.record_tokens(records, read_table(spark, data_dir, "stop_words")))
    return Linkage(tokens, matches)


def catalog_ingest(spark, data_dir):
    return ingest_catalogs(spark, data_dir)


def match_ingest(spark, data_dir):
    return ingest_matches(spark, data_dir)


def record_tokens(spark, data_dir):
    return linkage(spark, data_dir).tokens


def token_count(spark, data_dir):
    return ops.token_count(linkage(spark, data_dir).tokens)


def longest_records(spark, data_dir):
    return ops.longest_records(linkage(spark, data_dir).tokens)


def term_frequency(spark, data_dir):
    return ops.term_frequency(linkage(spark, data_dir).tokens)


def inverse_doc_frequency(spark, data_dir):
    return linkage(spark, data_dir).idf()


def lowest_idf_tokens(spark, data_dir):
    return ops.lowest_idf_tokens(linkage(spark, data_dir).idf())


def idf_histogram(spark, data_dir):
    return ops.idf_histogram(linkage(spark, data_dir).idf())


def tfidf_weights(spark, data_dir):
    return linkage(spark, data_dir).weights()


def record_norms(spark, data_dir):
    return linkage(spark, data_dir).norms()


def inverted_index(spark, data_dir):
    return ops.inverted_index(linkage(spark, data_dir).tokens)


def common_tokens(spark, data_dir):
    return ops.common_tokens(linkage(spark, data_dir).tokens)


def similarity_join(spark, data_dir):
    return linkage(spark, data_dir).similar()


def catalog_close_matches(spark, data_dir, threshold: float = 0.5):
    """Left-right pairs whose similarity reaches ``threshold``."""
    run = linkage(spark, data_dir)
    weights = run.weights()
    return ops.close_matches(weights, run.norms(weights), threshold)


def catalog_price_comparison(spark, data_dir):
    """From raw catalogs to the price of each left record beside that of its best right match (ingest included)."""
    lines = write_by_status(parse_product_lines(read_table(spark, data_dir, "product_lines")), work_path(spark, "catalog_lines"))
    tokens = checkpoint(ops.record_tokens(catalog_records(lines), read_table(spark, data_dir, "stop_words")))
    run = Linkage(tokens, _matches(spark, data_dir))
    weights = run.weights()
    return ops.price_comparison(ops.close_matches(weights, run.norms(weights)), catalog_prices(lines))


def catalog_entity_resolution(spark, data_dir):
    """From raw catalogs and known matches to one entity per product: records linked at the threshold that
    recovers the known matches best. The table is written and read back."""
    run = linkage(spark, data_dir, ingest=True)
    similar = run.similar(mark_known=True)
    threshold = ops.best_threshold(ops.threshold_sweep(ops.gold_pair_scores(run.matches, similar), similar))
    return checkpoint(ops.entities(run.records, similar, threshold), "entities")


def all_pairs_similarity(spark, data_dir):
    run = linkage(spark, data_dir)
    weights = run.weights()
    return ops.all_pairs_similarity(run.records, weights=weights, norms=run.norms(weights))


def pair_cosine(spark, data_dir):
    """Similarity of the titles of every known match."""
    return ops.pair_cosine(match_titles(spark, data_dir), linkage(spark, data_dir).idf(),
                           read_table(spark, data_dir, "stop_words"))


def gold_pair_scores(spark, data_dir):
    run = linkage(spark, data_dir)
    return ops.gold_pair_scores(run.matches, run.similar(mark_known=True))


def gold_similarity_summary(spark, data_dir):
    run = linkage(spark, data_dir)
    return ops.gold_similarity_summary(run.records, run.matches, run.similar(mark_known=True))


def score_histogram(spark, data_dir):
    return ops.score_histogram(linkage(spark, data_dir).similar())


def catalog_linkage_evaluation(spark, data_dir):
    """From raw catalogs and known matches (ingested with quarantine) to the threshold sweep."""
    run = linkage(spark, data_dir, ingest=True)
    similar = run.similar(mark_known=True)
    return ops.threshold_sweep(ops.gold_pair_scores(run.matches, similar), similar)


# DuckDB statements of the linkage jobs over the raw tables. ``_RECORDS`` parses catalogs with
# the same greedy pattern, ``_TOKENS`` lower-cases A-Z, takes word runs and drops stop words
# by position, and the rest follow the definitions with plain joins and aggregates.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RECORDS = """
records AS (
  SELECT catalog, id, arg_min(text, line_id) AS text, min(line_id) AS line_id FROM (
    SELECT catalog, line_id, replace(g.g1, '"', '') AS id, g.g2 || ' ' || g.g3 || ' ' || g.g4 AS text
    FROM (SELECT catalog, line_id, line,
                 regexp_extract(line, '^(.+),"(.+)",(.*),(.*),(.*)', ['g1', 'g2', 'g3', 'g4', 'g5']) AS g
          FROM product_lines WHERE regexp_matches(line, '^(.+),"(.+)",(.*),(.*),(.*)'))
    WHERE g.g1 <> '"id"')
  GROUP BY catalog, id)"""
_MATCHES = """
matches AS (
  SELECT DISTINCT replace(g.a, '"', '') AS left_id, replace(g.b, '"', '') AS right_id
  FROM (SELECT regexp_extract(line, '^(.+),(.+)', ['a', 'b']) AS g FROM match_lines
        WHERE regexp_matches(line, '^(.+),(.+)'))
  WHERE g.a <> '"idLeft"')"""
_TOKENS = f"""
raw_tokens AS (
  SELECT catalog, id, unnest(t) AS token, generate_subscripts(t, 1) AS pos
  FROM (SELECT catalog, id, regexp_extract_all(translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}'), '[a-z0-9_]+') AS t
        FROM records)),
kept AS (SELECT * FROM raw_tokens WHERE token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
flat AS (SELECT catalog, id, token FROM kept),
sizes AS (SELECT r.catalog, r.id, count(k.token) AS n FROM records r LEFT JOIN kept k USING (catalog, id)
          GROUP BY r.catalog, r.id),
tf AS (SELECT f.catalog, f.id, f.token, count(*) / any_value(s.n) AS tf FROM flat f JOIN sizes s USING (catalog, id)
       GROUP BY f.catalog, f.id, f.token),
idf AS (SELECT token, count(DISTINCT (catalog, id)) AS df,
               CAST((SELECT count(*) FROM records) AS DOUBLE) / count(DISTINCT (catalog, id)) AS idf
        FROM flat GROUP BY token),
weights AS (SELECT tf.catalog, tf.id, tf.token, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (token)),
norms AS (SELECT r.catalog, r.id, coalesce(sqrt(sum(w.weight * w.weight)), 0.0) AS norm
          FROM records r LEFT JOIN weights w USING (catalog, id) GROUP BY r.catalog, r.id),
scored AS (
  SELECT l.id AS left_id, r.id AS right_id, sum(l.weight * r.weight) / (any_value(nl.norm) * any_value(nr.norm)) AS similarity
  FROM weights l JOIN weights r ON l.token = r.token AND l.catalog = 'left' AND r.catalog = 'right'
  JOIN norms nl ON nl.catalog = 'left' AND nl.id = l.id
  JOIN norms nr ON nr.catalog = 'right' AND nr.id = r.id
  GROUP BY l.id, r.id),
gold AS (SELECT m.left_id, m.right_id, coalesce(s.similarity, 0.0) AS similarity
         FROM matches m LEFT JOIN scored s USING (left_id, right_id))"""


def _linkage_sql(body: str) -> str:
    return f"WITH {_RECORDS},{_MATCHES},{_TOKENS}\n{body}"


CATALOG_INGEST_SQL = _linkage_sql("SELECT catalog, id, text, line_id FROM records")
MATCH_INGEST_SQL = _linkage_sql("SELECT left_id, right_id FROM matches")
RECORD_TOKENS_SQL = _linkage_sql(
    "SELECT r.catalog, r.id, coalesce(list(k.token ORDER BY k.pos) FILTER (WHERE k.token IS NOT NULL), []) AS tokens "
    "FROM records r LEFT JOIN kept k USING (catalog, id) GROUP BY r.catalog, r.id")
TOKEN_COUNT_SQL = _linkage_sql("SELECT catalog, CAST(sum(n) AS BIGINT) AS tokens FROM sizes GROUP BY catalog")
LONGEST_RECORDS_SQL = _linkage_sql(
    "SELECT catalog, id, n AS tokens FROM (SELECT catalog, id, n, row_number() OVER "
    "(PARTITION BY catalog ORDER BY n DESC, id) AS k FROM sizes) WHERE k = 1")
TERM_FREQUENCY_SQL = _linkage_sql("SELECT catalog, id, token, tf FROM tf")
INVERSE_DOC_FREQUENCY_SQL = _linkage_sql("SELECT token, df, idf FROM idf")
LOWEST_IDF_TOKENS_SQL = _linkage_sql(
    "SELECT token, idf, CAST(row_number() OVER (ORDER BY idf, token) AS INTEGER) AS rank FROM idf "
    "ORDER BY idf, token LIMIT 11")
TFIDF_WEIGHTS_SQL = _linkage_sql("SELECT catalog, id, token, weight FROM weights")
RECORD_NORMS_SQL = _linkage_sql("SELECT catalog, id, norm FROM norms")
INVERTED_INDEX_SQL = _linkage_sql("SELECT DISTINCT catalog, token, id FROM flat")
COMMON_TOKENS_SQL = _linkage_sql(
    "SELECT l.id AS left_id, r.id AS right_id, list(DISTINCT l.token ORDER BY l.token) AS tokens "
    "FROM (SELECT DISTINCT catalog, id, token FROM flat) l JOIN (SELECT DISTINCT catalog, id, token FROM flat) r "
    "ON l.token = r.token AND l.catalog = 'left' AND r.catalog = 'right' GROUP BY l.id, r.id")
SIMILARITY_JOIN_SQL = _linkage_sql("SELECT left_id, right_id, similarity FROM scored")
ALL_PAIRS_SIMILARITY_SQL = _linkage_sql(
    "SELECT l.id AS left_id, r.id AS right_id, coalesce(s.similarity, 0.0) AS similarity "
    "FROM records l JOIN records r ON l.catalog = 'left' AND r.catalog = 'right' "
    "LEFT JOIN scored s ON s.left_id = l.id AND s.right_id = r.id")
GOLD_PAIR_SCORES_SQL = _linkage_sql("SELECT left_id, right_id, similarity FROM gold")
GOLD_SIMILARITY_SUMMARY_SQL = _linkage_sql(
    "SELECT count(*) AS true_pairs, avg(g.similarity) AS avg_true_similarity, "
    "((SELECT coalesce(sum(similarity), 0) FROM scored) - coalesce(sum(g.similarity), 0)) / "
    "((SELECT count(*) FROM records WHERE catalog = 'left') * (SELECT count(*) FROM records WHERE catalog = 'right') - count(*)) "
    "AS avg_other_similarity FROM gold g "
    "WHERE g.left_id IN (SELECT id FROM records WHERE catalog = 'left') "
    "AND g.right_id IN (SELECT id FROM records WHERE catalog = 'right')")
SCORE_HISTOGRAM_SQL = _linkage_sql(
    "SELECT CAST(b.bin AS INTEGER) AS bin, count(s.similarity) AS pairs FROM range(0, 101) b(bin) "
    "LEFT JOIN scored s ON floor(round(s.similarity * 100, 7)) = b.bin GROUP BY b.bin")
CATALOG_LINKAGE_EVALUATION_SQL = f"WITH {_RECORDS},{_MATCHES},{_TOKENS}," + """
t AS (SELECT CAST(k AS INTEGER) AS k FROM range(0, 100) r(k)),
counts AS (
  SELECT t.k,
    (SELECT count(*) FROM gold WHERE floor(round(similarity * 100, 7)) >= t.k) AS tp,
    (SELECT count(*) FROM scored s WHERE floor(round(s.similarity * 100, 7)) >= t.k
       AND NOT EXISTS (SELECT 1 FROM gold g WHERE g.left_id = s.left_id AND g.right_id = s.right_id)) AS fp,
    (SELECT count(*) FROM gold WHERE floor(round(similarity * 100, 7)) < t.k) AS fn
  FROM t),
pr AS (SELECT k, tp, fp, fn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM counts)
SELECT k / 100 AS threshold, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM pr"""
CATALOG_CLOSE_MATCHES_SQL = f"SELECT * FROM ({SIMILARITY_JOIN_SQL}) WHERE round(similarity, 9) >= 0.5"
CATALOG_PRICE_COMPARISON_SQL = f"""
WITH matches AS ({CATALOG_CLOSE_MATCHES_SQL}),
best AS (SELECT left_id, right_id, similarity FROM matches
         QUALIFY row_number() OVER (PARTITION BY left_id ORDER BY round(similarity, 9) DESC, right_id) = 1),
lines AS (SELECT catalog, line_id, regexp_extract(line, '^(.+),"(.+)",(.*),(.*),(.*)', ['id', 'a', 'b', 'c', 'price']) AS g
          FROM product_lines WHERE regexp_matches(line, '^(.+),"(.+)",(.*),(.*),(.*)')),
priced AS (SELECT catalog, replace(g.id, '"', '') AS id,
                  regexp_extract(arg_min(trim(replace(g.price, '"', '')), line_id), '^([0-9]+(?:\\.[0-9]+)?)(?:\\s+([A-Za-z]+))?$', ['amount', 'currency']) AS p
           FROM lines WHERE g.id <> '"id"' GROUP BY 1, 2),
prices AS (SELECT catalog, id, TRY_CAST(p.amount AS DOUBLE) AS amount, lower(p.currency) AS currency FROM priced)
SELECT left_id, right_id, similarity, l.amount AS left_price, r.amount AS right_price,
       CASE WHEN l.currency = r.currency THEN r.amount - l.amount END AS difference
FROM best JOIN prices l ON l.catalog = 'left' AND l.id = left_id JOIN prices r ON r.catalog = 'right' AND r.id = right_id"""
