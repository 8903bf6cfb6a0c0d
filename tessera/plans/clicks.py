"""Click-prediction jobs: parse and split click rows, encode categories one-hot or hashed,
fit logistic models by full-batch descent and evaluate them by log loss and ROC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.metrics import log_loss
from tessera.operators import clicks as ops
from tessera.operators.logistic import LogisticModel, fit_logistic, score_logistic
from tessera.operators.partitioned_logistic import fit_partitioned, score_partitioned
from tessera.session import checkpoint, work_path
from tessera.sources.clicks import parse_click_lines
from tessera.sources.quarantine import write_by_status
from tessera.sources.tables import read_table, spread

ONE_HOT_FIT = dict(iterations=50, step=10.0, reg=1e-6)
# Up to here an array of all weights takes 40 MB and travels with each iteration.
MOST_DIRECT_FEATURES = 5_000_000
GRID_STEPS = (1.0, 10.0)
GRID_REGS = (1e-6, 1e-3)
GRID_ITERATIONS = 500


def _rows(spark, data_dir) -> DataFrame:
    parsed = parse_click_lines(spread(read_table(spark, data_dir, "click_lines")))
    return parsed.where(F.col("status") == "valid").select("line_id", "label", "features")


def ingest_clicks(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or work_path(spark, "clicks_ingest")
    lines = write_by_status(parse_click_lines(read_table(spark, data_dir, "click_lines")), path)
    return lines.where("status = 'valid'").select("line_id", "label", "features")


@dataclass
class ClickData:
    """Split click rows and their encodings, each materialized once in the shared folder."""
    rows: DataFrame

    def __post_init__(self):
        self.rows = checkpoint(ops.click_split(self.rows))
        self._dictionary = None
        self._one_hot = None
        self._hashed = None

    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def dictionary(self) -> DataFrame:
        if self._dictionary is None:
            self._dictionary = checkpoint(ops.one_hot_dictionary(self.train()))
        return self._dictionary

    def one_hot(self) -> DataFrame:
        if self._one_hot is None:
            self._one_hot = checkpoint(ops.one_hot_encode(self.rows, self.dictionary()))
        return self._one_hot

    def hashed(self) -> DataFrame:
        if self._hashed is None:
            self._hashed = checkpoint(ops.hash_features(self.rows))
        return self._hashed

    def one_hot_size(self) -> int:
        return self.dictionary().count()


def _data(spark, data_dir) -> ClickData:
    return ClickData(_rows(spark, data_dir))


def fit_one_hot(data: ClickData, most_direct: int = MOST_DIRECT_FEATURES) -> LogisticModel | DataFrame:
    """The one-hot model. With more than ``most_direct`` features its weights are a table instead of an array; both
    ways take the same steps."""
    train = data.one_hot().where(F.col("split") == "train")
    if data.one_hot_size() > most_direct:
        return fit_partitioned(train, **ONE_HOT_FIT)
    return fit_logistic(train, data.one_hot_size(), [(ONE_HOT_FIT["step"], ONE_HOT_FIT["reg"])],
                        ONE_HOT_FIT["iterations"])[0]


def probabilities(encoded: DataFrame, model: LogisticModel | DataFrame, values_col: str | None = None) -> DataFrame:
    if isinstance(model, DataFrame):
        return score_partitioned(encoded, model, ["line_id", "split", "label"], values_col=values_col)
    scored = score_logistic(encoded, [model], values_col=values_col, keep=("line_id", "split"))
    return scored.select("line_id", "split", "label", F.get(F.col("probabilities"), 0).alias("probability"))


def grid_search(data: ClickData, iterations: int = GRID_ITERATIONS):
    """All grid cells advance together; each cell's validation log loss, and the best cell."""
    hashed = data.hashed()
    cells = [(s, r) for s in GRID_STEPS for r in GRID_REGS]
    models = fit_logistic(hashed.where(F.col("split") == "train"), ops.HASH_BUCKETS, cells, iterations,
                          values_col="values")
    val = hashed.where(F.col("split") == "validation")
    scored = score_logistic(val, models, values_col="values", keep=("line_id",))
    losses = scored.agg(*[F.avg(log_loss(F.get(F.col("probabilities"), k), F.col("label"))).alias(f"c{k}")
                          for k in range(len(models))]).first()
    values = [losses[f"c{k}"] for k in range(len(models))]
    finite = [v for v in values if v is not None]
    best_value = min(finite) if finite else None
    best = next((k for k, v in enumerate(values) if v == best_value), None)
    return models, values, best


def clicks_ingest(spark, data_dir):
    return ingest_clicks(spark, data_dir)


def click_split(spark, data_dir):
    return ops.click_split(_rows(spark, data_dir)).select("line_id", "split")


def distinct_features(spark, data_dir):
    return ops.distinct_features(_rows(spark, data_dir))


def feature_cardinality(spark, data_dir):
    return ops.feature_cardinality(ops.click_split(_rows(spark, data_dir)).where(F.col("split") == "train"))


def one_hot_dictionary(spark, data_dir):
    return _data(spark, data_dir).dictionary()


def one_hot_encode(spark, data_dir):
    return _data(spark, data_dir).one_hot()


def feature_counts(spark, data_dir):
    return ops.feature_counts(_data(spark, data_dir).one_hot().where(F.col("split") == "train"))


def feature_frequency_buckets(spark, data_dir):
    counts = ops.feature_counts(_data(spark, data_dir).one_hot().where(F.col("split") == "train"))
    return ops.feature_frequency_buckets(counts)


def hash_features(spark, data_dir):
    return _data(spark, data_dir).hashed()


def feature_sparsity(spark, data_dir):
    data = _data(spark, data_dir)
    return ops.feature_sparsity(data.one_hot().where(F.col("split") == "train"),
                                data.hashed().where(F.col("split") == "train"))


def _weight_table(spark, model: LogisticModel | DataFrame) -> DataFrame:
    """``index, weight``, the intercept as index -1."""
    if isinstance(model, DataFrame):
        return model.select(F.col("feature").cast("int").alias("index"), "weight")
    rows = [(i, float(w)) for i, w in enumerate(model.weights)] + [(-1, model.intercept)]
    return spark.createDataFrame(rows, "index int, weight double")


def logistic_fit(spark, data_dir):
    return _weight_table(spark, fit_one_hot(_data(spark, data_dir)))


def click_feature_importance(spark, data_dir):
    """From raw click rows to the validation log loss of the one-hot model when one field tells nothing."""
    data = ClickData(ingest_clicks(spark, data_dir))
    return ops.feature_importance(data.one_hot(), data.dictionary(), _weight_table(spark, fit_one_hot(data)))


def click_probability(spark, data_dir):
    data = _data(spark, data_dir)
    return probabilities(data.one_hot(), fit_one_hot(data))


def baseline_log_loss(spark, data_dir):
    return ops.baseline_log_loss(ops.click_split(_rows(spark, data_dir)))


def roc_curve(spark, data_dir):
    data = _data(spark, data_dir)
    scored = probabilities(data.one_hot(), fit_one_hot(data)).where(F.col("split") == "validation")
    return ops.roc_curve(checkpoint(scored))


def logistic_grid_search(spark, data_dir):
    _, values, best = grid_search(_data(spark, data_dir))
    cells = [(s, r) for s in GRID_STEPS for r in GRID_REGS]
    return spark.createDataFrame([(s, r, v, k == best) for k, ((s, r), v) in enumerate(zip(cells, values))],
                                 "step double, reg_param double, validation_log_loss double, best boolean")


def click_model_report(spark, data_dir):
    """From raw click lines (ingested with quarantine) to validation and test log loss of the
    baseline, the one-hot model and the hashed model chosen on validation."""
    data = ClickData(ingest_clicks(spark, data_dir))
    splits = ("validation", "test")
    rows = [("baseline", r["split"], r["log_loss"]) for r in ops.baseline_log_loss(data.rows).collect()
            if r["split"] in splits]
    one_hot = probabilities(data.one_hot(), fit_one_hot(data))
    rows += [("one_hot", r["split"], r["l"]) for r in one_hot.where(F.col("split").isin(*splits))
             .groupBy("split").agg(F.avg(log_loss(F.col("probability"), F.col("label"))).alias("l")).collect()]
    models, _, best = grid_search(data)
    if best is not None:
        hashed = probabilities(data.hashed(), models[best], values_col="values")
        rows += [("hashed", r["split"], r["l"]) for r in hashed.where(F.col("split").isin(*splits))
                 .groupBy("split").agg(F.avg(log_loss(F.col("probability"), F.col("label"))).alias("l")).collect()]
    return spark.createDataFrame(rows, "model string, split string, log_loss double")


# DuckDB statements of the click jobs over the raw tables.
_CLICKS = """
cparts AS (SELECT line_id, string_split(replace(line, chr(9), ','), ',') AS f FROM click_lines),
crows AS (
  SELECT line_id, CAST(f[1] AS DOUBLE) AS label,
         list_transform(f[2:], lambda v, i: {'feature_id': CAST(i - 1 AS INTEGER), 'value': v}) AS features
  FROM cparts WHERE f[1] IN ('0', '1') AND len(f) >= 2),
csplit AS (
  SELECT *, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:' || line_id), 1, 8))::UBIGINT / 4294967296.0 AS u FROM crows)),
pairs AS (SELECT line_id, split, label, unnest(features, recursive := true) FROM csplit),
dict AS (
  SELECT feature_id, value, CAST(row_number() OVER (ORDER BY feature_id, value) - 1 AS INTEGER) AS index
  FROM (SELECT DISTINCT feature_id, value FROM pairs WHERE split = 'train')),
encoded AS (
  SELECT c.line_id, c.split, c.label, CAST((SELECT count(*) FROM dict) AS INTEGER) AS size,
         coalesce((SELECT list(d.index ORDER BY d.index) FROM pairs p JOIN dict d USING (feature_id, value)
                   WHERE p.line_id = c.line_id), []) AS indices
  FROM csplit c),
counts AS (SELECT index, count(*) AS rows FROM (SELECT unnest(indices) AS index FROM encoded WHERE split = 'train')
           GROUP BY index)"""


def _clicks_sql(body: str) -> str:
    return f"WITH {_CLICKS}\n{body}"


CLICKS_INGEST_SQL = _clicks_sql("SELECT line_id, label, features FROM crows")
CLICK_SPLIT_SQL = _clicks_sql("SELECT line_id, split FROM csplit")
DISTINCT_FEATURES_SQL = _clicks_sql("SELECT DISTINCT feature_id, value FROM pairs")
FEATURE_CARDINALITY_SQL = _clicks_sql(
    "SELECT feature_id, count(DISTINCT value) AS categories FROM pairs WHERE split = 'train' GROUP BY feature_id")
ONE_HOT_DICTIONARY_SQL = _clicks_sql("SELECT feature_id, value, index FROM dict")
ONE_HOT_ENCODE_SQL = _clicks_sql("SELECT line_id, split, label, size, indices FROM encoded")
FEATURE_COUNTS_SQL = _clicks_sql("SELECT index, rows FROM counts")
FEATURE_FREQUENCY_BUCKETS_SQL = _clicks_sql(
    "SELECT CAST(CASE " + " ".join(f"WHEN rows <= {2 ** k} THEN {2 ** k}" for k in range(11))
    + " END AS INTEGER) AS bucket, count(*) AS features FROM counts WHERE rows BETWEEN 1 AND 1024 GROUP BY 1")
BASELINE_LOG_LOSS_SQL = _clicks_sql(
    "SELECT split, avg(CASE WHEN label = 1 THEN -ln(CASE WHEN p = 0 THEN 1e-11 WHEN p = 1 THEN 1 - 1e-11 ELSE p END) "
    "ELSE -ln(1 - CASE WHEN p = 0 THEN 1e-11 WHEN p = 1 THEN 1 - 1e-11 ELSE p END) END) AS log_loss "
    "FROM csplit, (SELECT avg(label) AS p FROM csplit WHERE split = 'train') GROUP BY split")
