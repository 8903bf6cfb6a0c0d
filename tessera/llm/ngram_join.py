"""Join near-duplicate documents by the Jaccard similarity of their word n-grams.

The global order of all n-grams (that of their hashes) is cut into fragments. A first pass counts,
fragment by fragment, how many n-grams of each document occur in any other document; the partial
counts are summed per document. Whoever shares too few of its n-grams can't reach the similarity
with any partner, which leaves few documents. Among these, candidate pairs share one of their
rarest n-grams; their overlaps are counted per fragment and summed per pair.

A group of a million near copies has 10^12 pairs, but one spanning set of links says the same. Each
n-gram's candidates are first compared with one member only. What is then linked, directly or
not, needs no further comparison; all other candidate pairs are compared after that, so that every
link between separate groups is found. Many of those pairs are near misses: short sketches of the
sets and the number of rare n-grams that they share rule most of them out beforehand. Of the others,
the few that look most alike for each set come first, which leaves few groups to be told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import byte_values, hash_words, mix, space_classes, text_slices
from tessera.llm.tables import table, texts
from tessera.operators.components import smallest_reachable
from tessera.operators.grouping import join_groups
from tessera.session import checkpoint

FRAGMENTS_OF_A_PAIR = 8
MAX_COMMON = 100_000  # most frequent n-grams of the candidates, which come last in the order
BROADCAST_ROWS = 4_000_000  # ids; 64 MB. Longer lists are joined by shuffling

SKETCH_WORDS = 16  # of 64 bits
FIRST_PARTNERS = 3  # pairs of a set that are compared before all others

NO_ID = -(1 << 63)  # stands for a null id inside the tasks

_FACTORS = mix(np.arange(1, 33, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the row of each; a shorter text is one run."""
    words = hash_words(data, offsets, space_classes(), byte_values(fold_case=True))
    h, counts = words.hashes, words.counts
    rows = np.repeat(np.arange(len(counts)), counts)
    whole = max(len(h) - size + 1, 0)
    runs = np.zeros(whole, np.uint64)
    for k in range(size):
        runs += h[k:k + whole] * _FACTORS[k]
    inside = rows[:whole] == rows[size - 1:]
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.cumsum(counts) - counts
    rest = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        rest[has] += h[first[short[has]] + k] * _FACTORS[k]
    rest += counts[short].astype(np.uint64) * _FACTORS[-1]
    return mix(np.concatenate([runs[inside], rest])), np.concatenate([rows[:whole][inside], short])


def _distinct(h: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, row) in hash order, and whether a hash is new there."""
    order = np.lexsort((rows, h)) if np.any(rows[1:] < rows[:-1]) else np.argsort(h, kind="stable")
    h, rows = h[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    first = new.copy()
    first[1:] |= rows[1:] != rows[:-1]
    return h[first], rows[first], new[first]


def _set_keys(h: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """One hash per row for its whole set, whatever the order: equal sets get equal keys."""
    spread = mix(h + np.uint64(11))
    low = np.bincount(rows, (spread & np.uint64(0xFFFFFFFF)).astype(float), count)
    high = np.bincount(rows, (spread >> np.uint64(32)).astype(float), count)
    return mix(low.astype(np.uint64) + mix(high.astype(np.uint64))).astype(np.int64)


def shared_counts(docs: DataFrame, size: int, fragments: int, slice_bytes: int = 4 << 20) -> DataFrame:
    """For each row of ``docs`` one result with ``doc_id, set_key, n`` (its number of n-grams), and
    further results ``set_key, shared``: n-grams of that set met elsewhere, in parts to be summed.

    Every task sends an n-gram once, even if thousands of its documents hold it. Fragments compare
    32 bits of a hash: a chance agreement can only let a document through to the exact stage.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, most=slice_bytes):
                h, rows, new = _distinct(*shingle_sets(data, offsets, size))
                keys = _set_keys(h, rows, part.num_rows)
                group = np.cumsum(new) - 1
                common = np.bincount(group, minlength=1)[group] > 1 if len(h) else np.zeros(0, bool)
                n, shared = (np.bincount(r, minlength=part.num_rows) for r in (rows, rows[common]))
                ids = np.asarray(part.column("doc_id"))
                yield pa.record_batch({
                    "fragment": pa.array([int(keys[0]) % fragments], pa.int32()),
                    "doc_ids": pa.array([ids.astype(np.int64).tobytes()], pa.binary()),
                    "owners": pa.array([keys.tobytes()], pa.binary()),
                    "counts": pa.array([np.stack([n, shared]).astype(np.int64).tobytes()], pa.binary()),
                    "grams": pa.array([b""], pa.binary())})
                sent = ~common | new
                h, rows = h[sent], np.where(common[sent], part.num_rows, rows[sent])
                # the high half of a hash chooses the fragment, the rest is compared there
                place = ((h >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((rows, place))
                h, rows, place = h[order], rows[order], place[order]
                edges = np.searchsorted(place, np.arange(fragments + 1))
                known = np.append(keys, 0)
                out = []
                for f in np.flatnonzero(np.diff(edges)):
                    own = rows[edges[f]:edges[f + 1]]
                    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                    lengths = np.diff(np.append(starts, len(own)))
                    lengths = np.where(own[starts] == part.num_rows, -lengths, lengths)  # below 0: nobody's
                    out.append((int(f), known[own[starts]].tobytes(), lengths.astype(np.int32).tobytes(),
                                (h[edges[f]:edges[f + 1]] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()))
                if out:
                    fs, owners, lengths, grams = zip(*out)
                    yield pa.record_batch({
                        "fragment": pa.array(fs, pa.int32()), "doc_ids": pa.nulls(len(fs), pa.binary()),
                        "owners": pa.array(owners, pa.binary()), "counts": pa.array(lengths, pa.binary()),
                        "grams": pa.array(grams, pa.binary())})

    def compare(group: pa.Table) -> pa.Table:
        ids, owners, counts, grams = (group.column(c).to_pylist() for c in ("doc_ids", "owners", "counts", "grams"))
        out = []
        mine = [i for i, d in enumerate(ids) if d is None]
        for i in (i for i, d in enumerate(ids) if d is not None):
            n, shared = np.frombuffer(counts[i], np.int64).reshape(2, -1)
            out.append((np.frombuffer(ids[i], np.int64), np.frombuffer(owners[i], np.int64), n, shared, False))
        if mine:
            who = np.concatenate([np.frombuffer(owners[i], np.int64) for i in mine])
            runs = np.concatenate([np.frombuffer(counts[i], np.int32) for i in mine])
            keys = np.concatenate([np.frombuffer(grams[i], np.uint32) for i in mine])
            order = np.argsort(keys)
            keys = keys[order]
            twice = np.zeros(len(keys), bool)
            twice[1:] = keys[1:] == keys[:-1]
            twice[:-1] |= twice[1:]
            met = np.zeros(len(keys), bool)
            met[order] = twice
            owner = np.repeat(np.arange(len(runs)), np.abs(runs))
            shared = np.bincount(owner[met], minlength=len(runs))
            told = (shared > 0) & (runs > 0)
            zero = np.zeros(int(told.sum()), np.int64)
            out.append((zero, who[told], zero, shared[told], True))
        doc_id, set_key, n, shared = (np.concatenate(x) for x in list(zip(*out))[:4])
        partial = np.concatenate([np.full(len(o[0]), o[4]) for o in out])
        return pa.table({"doc_id": pa.array(doc_id, mask=partial), "set_key": set_key,
                         "n": pa.array(n, mask=partial), "shared": shared.astype(np.int64)})

    pieces = docs.mapInArrow(cut, "fragment int, doc_ids binary, owners binary, counts binary, grams binary")
    return pieces.groupBy("fragment").applyInArrow(compare, "doc_id bigint, set_key bigint, n bigint, shared bigint")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``set_key, n, grams`` with the sorted n-gram hashes of every row."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                h, rows, _ = _distinct(*shingle_sets(data, offsets, size))
                keys = _set_keys(h, rows, part.num_rows)
                order = np.argsort(rows, kind="stable")
                counts = np.bincount(rows, minlength=part.num_rows)
                edges = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.record_batch({"set_key": keys, "n": counts.astype(np.int64),
                                       "grams": pa.ListArray.from_arrays(edges, h[order].astype(np.int64))})

    return docs.mapInArrow(build, "set_key bigint, n bigint, grams array<bigint>")


def _least_common(repeated: DataFrame) -> int:
    """The smallest count that at most ``MAX_COMMON`` n-grams exceed."""
    above = 0
    for row in repeated.groupBy("count").agg(F.count("*").alias("grams")).orderBy(F.desc("count")).collect():
        above += row["grams"]
        if above > MAX_COMMON:
            return row["count"]
    return 2


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``gram, set_key, n, place``: the rarest n-grams of each set, as many as two sets of the wanted
    similarity can't both miss. Common n-grams come last, by frequency; others by hash."""
    grams = sets.select(F.explode("grams").alias("gram"))
    repeated = checkpoint(grams.groupBy("gram").count().where("count > 2"), "repeated")
    least = _least_common(repeated)
    rows = sorted((r["gram"], r["count"]) for r in repeated.where(F.col("count") > least).collect())
    spark = sets.sparkSession
    common = spark.sparkContext.broadcast((np.array([g for g, _ in rows], np.int64), np.array([c for _, c in rows], np.int64)))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for batch in batches:
            for set_key, n, listed in zip(batch.column("set_key").to_pylist(), batch.column("n").to_pylist(), batch.column("grams")):
                own = np.asarray(listed.values)
                weight = np.zeros(len(own), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    weight = np.where(known[at] == own, counts[at], 0)
                length = n - -(-percent * n // 100) + 1
                own = own[np.lexsort((own, weight))][:length]
                yield pa.record_batch({"gram": own, "set_key": np.full(len(own), set_key), "n": np.full(len(own), n),
                                       "place": np.arange(len(own))})

    return sets.mapInArrow(first, "gram bigint, set_key bigint, n bigint, place bigint")


def _sketches(sets: DataFrame) -> DataFrame:
    """``set_key, sketch``: bits that each n-gram of a set flips. Two sketches differ in at most as
    many bits as there are n-grams in only one of the sets."""
    bits = 64 * SKETCH_WORDS

    def flip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = [np.bincount(np.asarray(listed.values) & (bits - 1), minlength=bits).astype(np.uint8) & 1
                   for listed in batch.column("grams")]
            words = np.packbits(np.array(odd, np.uint8).reshape(-1, bits), axis=1).reshape(-1).view(np.int64)
            edges = np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCH_WORDS
            yield pa.record_batch({"set_key": batch.column("set_key"), "sketch": pa.ListArray.from_arrays(edges, words)})

    return sets.select("set_key", "grams").mapInArrow(flip, "set_key bigint, sketch array<bigint>")


def _differing(a: str, b: str) -> F.Column:
    """Bits in which the sketches of two sets differ."""
    # One function over the arrays: a sum spelled out word by word is too long for Java to compile.
    bits = F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _alike(a: str, b: str, percent: int) -> F.Column:
    """Whether the sketches of two sets allow the similarity."""
    return (100 + percent) * _differing(a, b) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` (with sizes ``nu, nv``) whose similarity reaches ``percent``. Overlaps are
    counted in every fragment on its own and summed."""
    left = fragments.select(F.col("set_key").alias("u"), "fragment", F.col("grams").alias("gu"))
    right = fragments.select(F.col("set_key").alias("v"), "fragment", F.col("grams").alias("gv"))
    partial = pairs.join(left, "u").join(right, ["v", "fragment"]).select(
        "u", "v", "nu", "nv", F.size(F.array_intersect("gu", "gv")).alias("both"))
    return (partial.groupBy("u", "v", "nu", "nv").agg(F.sum("both").alias("both"))
            .where(100 * F.col("both") >= percent * (F.col("nu") + F.col("nv") - F.col("both"))).select("u", "v"))


def _possible(a: str, b: str, percent: int) -> F.Column:
    """Whether two sets can still reach the similarity, from their sizes and from how many n-grams
    come before and after one that they share."""
    na, nb, pa, pb = (F.col(f"{side}.{c}") for c in ("n", "place") for side in (a, b))
    most = F.least(pa, pb) + F.least(na - pa, nb - pb)
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & ((100 + percent) * most >= percent * (na + nb))


def _pair(a: str, b: str) -> list[F.Column]:
    swap = F.col(f"{a}.set_key") > F.col(f"{b}.set_key")
    pick = lambda c, x, y: F.when(swap, F.col(f"{x}.{c}")).otherwise(F.col(f"{y}.{c}"))
    return [pick(c, *sides).alias(name + end) for c, name in (("set_key", ""), ("n", "n"), ("place", "p"))
            for sides, end in (((a, b), "u"), ((b, a), "v"))]


def _reaching(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs that can still reach the similarity, with the bits in which they are ``differing``, from
    one row of ``_pair`` for every n-gram among the rarest of both sets. What they share beyond these comes after the last such n-gram in both, and
    after the rarest ones of at least one."""
    rest = lambda n: F.ceil(percent * F.col(n) / 100) - 1  # n-grams that aren't among the rarest
    after = F.least(F.col("nu") - F.max("pu"), F.col("nv") - F.max("pv")) - 1
    most = F.count("*") + F.least(after, F.greatest(rest("nu"), rest("nv")))
    return (shared.groupBy("u", "v", "nu", "nv").agg(most.alias("most"), F.first("differing").alias("differing"))
            .where((100 + percent) * F.col("most") >= percent * (F.col("nu") + F.col("nv"))).drop("most"))


def _likeliest(pairs: DataFrame) -> DataFrame:
    """For each set the ``FIRST_PARTNERS`` pairs whose sketches differ least for their sizes."""
    sides = pairs.withColumn("node", F.explode(F.array("u", "v")))
    order = Window.partitionBy("node").orderBy(F.col("differing") / (F.col("nu") + F.col("nv")), "u", "v")
    return (sides.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FIRST_PARTNERS)
            .select("u", "v", "nu", "nv").distinct())


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose sets are not in one group yet."""
    for side in ("u", "v"):
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"c{side}")), side, "left")
    return pairs.where(F.coalesce("cu", "u") != F.coalesce("cv", "v")).select("u", "v", "nu", "nv")


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` for the keys of ``sets`` (``set_key, n, grams``) that have a link."""
    prefixes = checkpoint(_prefixes(sets, percent), "prefixes")
    fragments = checkpoint(sets.select("set_key", F.explode(F.expr(
        f"transform(sequence(0, {FRAGMENTS_OF_A_PAIR - 1}), f -> named_struct('fragment', f, 'grams', "
        f"filter(grams, g -> pmod(g, {FRAGMENTS_OF_A_PAIR}) = f)))")).alias("cut"))
        .select("set_key", "cut.fragment", "cut.grams").where(F.size("grams") > 0), "fragments")
    member = F.struct("set_key", "n", "place")
    # One order for all n-grams: most of those that a group shares then have the same leader.
    chosen = F.struct(F.xxhash64("set_key").alias("draw"), "set_key", "n", "place")
    leaders = prefixes.groupBy("gram").agg(F.min(chosen).alias("a"), F.count("*").alias("members")).where("members > 1").drop("members")
    led = checkpoint(prefixes.select("gram", member.alias("b")).join(leaders, "gram"), "led")
    pairs = led.where("a.set_key != b.set_key").where(_possible("a", "b", percent)).select(*_pair("a", "b")[:4]).distinct()
    links = checkpoint(_linked(pairs, fragments, percent), "pairs")
    groups = checkpoint(smallest_reachable(links), "groups")

    placed = (led.withColumn("node", F.col("b.set_key")).join(groups.withColumnRenamed("component", "cb"), "node", "left")
              .withColumn("cb", F.coalesce("cb", "node")).drop("node")
              .withColumn("node", F.col("a.set_key")).join(groups.withColumnRenamed("component", "ca"), "node", "left")
              .withColumn("ca", F.coalesce("ca", "node")).drop("node"))
    placed = checkpoint(placed, "placed")
    apart = placed.where("ca != cb")
    sketches = checkpoint(_sketches(sets), "sketches")

    def members(rows: DataFrame, name: str) -> DataFrame:
        full = F.struct("b.set_key", "b.n", "b.place", "sketch").alias(name)
        return (rows.withColumn("set_key", F.col("b.set_key")).join(sketches, "set_key")
                .select("gram", full, F.col("cb").alias(f"c{name}"), F.expr("ca = cb").alias(f"near_{name}")))

    one, other = members(apart, "x"), members(placed.join(apart.select("gram").distinct(), "gram", "left_semi"), "y")
    once = F.col("near_y") | (F.col("x.set_key") < F.col("y.set_key"))
    shared = (one.join(other, "gram").where("cx != cy").where(once & _possible("x", "y", percent) & _alike("x", "y", percent))
              .select(*_pair("x", "y"), _differing("x", "y").alias("differing")))
    more = checkpoint(_reaching(shared, percent).join(pairs.select("u", "v"), ["u", "v"], "left_anti"), "near")
    likely = checkpoint(_likeliest(more), "likely")
    found = checkpoint(_linked(likely, fragments, percent), "pairs")
    if found.limit(1).count():
        links = links.union(found)
        groups = checkpoint(smallest_reachable(links), "groups")
    rest = _between(more.join(likely, ["u", "v"], "left_anti"), groups)
    found = checkpoint(_linked(rest, fragments, percent), "pairs")
    return smallest_reachable(links.union(found)) if found.limit(1).count() else groups


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, fragment_bytes: int = 48 << 20) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id, text``) by similarity: ``doc_id, n_shingles, component_id``.

    Texts are sets of runs of ``size`` words, A-Z in lower case; a shorter text is one run, and a
    text without words is empty and similar to nothing. Two texts are linked when their Jaccard
    similarity is at least ``percent`` / 100, and ``component_id`` is the smallest id that links
    reach. A null text is empty. Every row is judged by its own text, so rows that repeat an id but
    not its text may be in different groups. A row without id has no component. An empty table
    gives no rows.
    The result is the groups only, found from a spanning set of links: neither the pairs of similar
    texts nor their number, as pairs inside a group that is already connected aren't compared.
    Each fragment holds the n-grams of about ``fragment_bytes`` of text.
    """
    rows = texts(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    total = rows.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    counted = checkpoint(shared_counts(rows, size, max(64, -(-total // fragment_bytes))), "shared")
    documents = counted.where("n is not null").select(
        F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "set_key", F.col("n").alias("n_shingles"))
    classes = checkpoint(counted.groupBy("set_key").agg(F.min(F.expr(f"nullif(doc_id, {NO_ID})")).alias("first_id"),
                                                        F.max("n").alias("n"), F.sum("shared").alias("shared")), "classes")
    hopeful = classes.where((F.col("n") > 0) & F.col("first_id").isNotNull()
                            & (100 * F.col("shared") >= percent * F.col("n"))).select("set_key", F.col("first_id").alias("doc_id"))
    if hopeful.count() <= BROADCAST_ROWS:
        hopeful = F.broadcast(hopeful)
    candidates = rows.join(hopeful.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = checkpoint(_sets(candidates, size).join(hopeful.select("set_key"), "set_key", "left_semi")
                      .dropDuplicates(["set_key"]), "sets")
    groups = similar_groups(sets, percent).withColumnRenamed("node", "set_key")
    members = classes.where("n > 0").join(groups, "set_key", "left").withColumn("group", F.coalesce("component", "set_key"))
    smallest = members.groupBy("group").agg(F.min("first_id").alias("component_id"), F.count("*").alias("sets"))
    known = join_groups(members, smallest, "group", "sets").select("set_key", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return documents.join(known, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
