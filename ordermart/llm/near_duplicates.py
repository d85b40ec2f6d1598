"""Near-duplicate documents by a size-aware join on the Jaccard similarity of word shingles.

The join is exact: every pair of documents at or above the threshold is linked, directly or
through others.  It runs in these steps.

1. Documents with equal shingle sets form one class, and one of them stands for it.
2. Shingles are counted over all documents.  A shingle that only one document has can't be
   shared, so a document in which more than a quarter (for 0.75) are such is done.
3. Small sets enumerate their subsets: two similar small sets have their whole intersection as
   a common subset.  Linking each member of a subset's group to the smallest is enough.
4. Large sets scan inverted lists, which hold only as many of a set's shingles as the
   threshold demands, the rarest first, so that a passage that very many documents share makes
   no long lists.  Lists link to one pivot first; then only pairs that are still in different
   components are compared, so a group of copies never expands into all its pairs.  Near
   copies of one text are compared by what sets them apart from it, not by what all share.

The boundary between small and large is where enumerating subsets costs more than scanning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textbytes as tb
from ordermart.llm.components import connected_components
from ordermart.llm.tables import stored

SHINGLE = 5
#: The similarity threshold in percent.
PERCENT = 75
#: Shingles counted together by one task, about; memory is some 50 bytes for each.
RANGE_SHINGLES = 2_000_000
#: Bytes of text of which a task sorts the shingles at once.
COUNTED_BYTES = 4 << 20
#: Shingles are counted in 2 to this power of buckets to tell rare ones from frequent ones.
RARITY_BITS = 18
#: Sets above this size never enumerate subsets; it bounds the cost search.
MOST_ENUMERATED = 10


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: tb.SpanHasher,
                  ) -> tuple[np.ndarray, np.ndarray]:
    """(document, shingle) pairs of a block without repeats, by document and shingle.

    Shingles keep 56 bits of their hash; the lowest byte, always 0, costs nothing in a shuffle.
    """
    data = tb.LOWER[data]
    starts, ends = tb.word_spans(data, offsets)
    doc = np.searchsorted(offsets, starts, "right") - 1
    words = hasher(data, starts, ends)
    runs = tb.shingles(words, SHINGLE)
    whole = doc[SHINGLE - 1:] == doc[:max(len(doc) - SHINGLE + 1, 0)]
    tokens, docs = [runs[whole[:len(runs)]]], [doc[:len(runs)][whole[:len(runs)]]]
    count = np.bincount(doc, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    for n in range(1, SHINGLE):  # a document of fewer words is one shingle
        short = np.flatnonzero(count == n)
        total = np.full(len(short), n, np.uint64)
        for k in range(n):
            total = tb.mix(total + words[first[short] + k])
        tokens.append(total)
        docs.append(short)
    token, doc = np.concatenate(tokens) & np.uint64(0xFFFFFFFFFFFFFF00), np.concatenate(docs)
    order = np.argsort(token)
    order = order[np.argsort(doc[order], kind="stable")]
    token, doc = token[order], doc[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], token[new]


def shingle_digests(documents: DataFrame) -> DataFrame:
    """``id, text`` -> ``id, n, h1, h2``: size and 128-bit hash of each document's set."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.SpanHasher()
        for batch in batches:
            for first, end, data, offsets in tb.text_blocks(batch.column(1)):
                doc, token = _shingle_sets(data, offsets, hasher)
                n = np.bincount(doc, minlength=end - first)
                sums = []
                for salt in (0x632BE59BD9B4E019, 0x8CB92BA72F3D8DD7):
                    total = np.concatenate([np.zeros(1, np.uint64),
                                            np.cumsum(tb.mix(token ^ np.uint64(salt)))])
                    at = np.concatenate([[0], np.cumsum(n)])
                    sums.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(n), *map(pa.array, sums)],
                    ["id", "n", "h1", "h2"])

    return documents.select("id", "text").mapInArrow(digest, "id long, n long, h1 long, h2 long")


def shared_shingles(documents: DataFrame, ranges: int) -> DataFrame:
    """``id, text`` -> ``id, token``: the shingles that two or more documents have.

    Within a task's batch
    repeated shingles are found at once and leave one count behind, so the tasks that count a
    range see a frequent shingle once a batch, not once a document.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.SpanHasher()
        for batch in batches:
            held, size = [], 0
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in tb.text_blocks(batch.column(1)):
                doc, token = _shingle_sets(data, offsets, hasher)
                held.append((doc + first, token))
                size += len(data)
                if size >= COUNTED_BYTES or end == len(ids):
                    yield from dealt(ids, *map(np.concatenate, zip(*held)))
                    held, size = [], 0

    def dealt(ids: np.ndarray, doc: np.ndarray, token: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(token):
            return
        order = np.argsort(token, kind="stable")
        token, doc = token[order], doc[order]
        same = token[1:] == token[:-1]
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        first = np.concatenate([[True], ~same])[:len(token)]
        yield from _rows_by_document(ids[doc[again]], token[again])
        # One entry for each shingle; those of two or more documents of this batch have no owner.
        token, owner, owned = token[first], ids[doc[first]], ~again[first]
        cuts = np.searchsorted(token, _range_starts(ranges))
        parts = [(r, token[a:b], _packed_owners(owner[a:b], owned[a:b])) for r, (a, b) in
                 enumerate(zip(cuts, [*cuts[1:], len(token)])) if b > a]
        out = [(r, _planes(np.diff(t, prepend=np.uint64(0))), o) for r, t, o in parts]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary()),
             pa.array([x[2] for x in out], pa.binary()), pa.nulls(len(out), pa.int64())],
            ["part", "tokens", "owners", "id"])

    def count(key: tuple, table: pa.Table) -> pa.Table:
        known = [b for b in table.to_batches() if len(b)]
        rows = pa.Table.from_batches(known, table.schema)
        through = rows.filter(rows["owners"].is_null()) if len(rows) else rows
        counted = rows.filter(rows["owners"].is_valid()) if len(rows) else rows
        ids, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for i, t in zip(through["id"].to_pylist(), through["tokens"].to_pylist()):
            tokens.append(np.frombuffer(t, np.uint64))
            ids.append(np.full(len(tokens[-1]), i))
        if len(counted):
            token = np.concatenate([np.cumsum(_from_planes(x.as_py()).view(np.uint64))
                                    for x in counted["tokens"]])
            owner, owned = map(np.concatenate, zip(*[_unpacked_owners(x.as_py())
                                                     for x in counted["owners"]]))
            order = np.argsort(token, kind="stable")
            token, owner, owned = token[order], owner[order], owned[order]
            same = token[1:] == token[:-1]
            again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            again &= owned
            ids.append(owner[again])
            tokens.append(token[again])
        return pa.table({"id": np.concatenate(ids), "token": np.concatenate(tokens).view(np.int64)})

    dealt_rows = documents.select("id", "text").mapInArrow(
        deal, "part long, tokens binary, owners binary, id long")
    part = F.coalesce(F.when(F.col("part") >= 0, F.col("part")), F.pmod("id", F.lit(ranges)))
    return (dealt_rows.withColumn("part", part).groupBy("part")
            .applyInArrow(count, "id long, token long"))


def _range_starts(ranges: int) -> np.ndarray:
    return np.array([(r << 64) // ranges for r in range(ranges)], np.uint64)


def _planes(values: np.ndarray) -> bytes:
    """64-bit values byte by byte, all lowest bytes first: the high ones compress to nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _packed_owners(ids: np.ndarray, owned: np.ndarray) -> bytes:
    """Ids as distances from their smallest, which comes first; 0 stands for no owner."""
    low = ids[owned].min(initial=np.iinfo(np.int64).max)
    return _planes(np.concatenate([[low], np.where(owned, ids - low + 1, 0)]))


def _unpacked_owners(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids, and which of them are owners."""
    values = _from_planes(data)
    return values[1:] - 1 + values[0], values[1:] != 0


def _rows_by_document(ids: np.ndarray, token: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each document with its tokens; part -1 lets the id decide where it goes."""
    if not len(ids):
        return
    order = np.argsort(ids, kind="stable")
    ids, token = ids[order], token[order]
    cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    tokens = [token[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(ids)])]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(cuts), -1)), pa.array(tokens, pa.binary()),
         pa.nulls(len(cuts), pa.binary()), pa.array(ids[cuts])], ["part", "tokens", "owners", "id"])


def _keys_needed(n: Column) -> Column:
    """Of any order of a set's elements, so many first ones hold one of every partner's."""
    return (n - F.ceil(n * PERCENT / 100) + 1).cast("int")


def _linked(common: Column, a: Column, b: Column) -> Column:
    return common * (100 + PERCENT) >= (a + b) * PERCENT


def _possible(common: Column, a: str, b: str) -> Column:
    """Whether two sets can be linked that share ``common`` of their list entries.

    Beyond its list entries a set has one element less than a link needs at least.
    """
    rest = F.ceil(F.greatest(a, b) * PERCENT / 100) - 1
    fits = _linked(F.least(a, b), F.col(a), F.col(b))
    return fits & _linked(common + rest, F.col(a), F.col(b))


def _list_entries(sets: DataFrame) -> DataFrame:
    """``id, n, needed, tokens`` -> ``id, n, needed, token``: the rarest tokens of each set.

    Any order of the tokens finds all links, if only it is the same for all sets.  So it is enough
    to know how many a bucket of tokens holds, and these counts have a fixed size.
    """
    counted = (sets.select(F.explode("tokens").alias("token"))
               .groupBy(F.shiftrightunsigned("token", 64 - RARITY_BITS).alias("bucket"))
               .agg(F.count(F.lit(1)).alias("count")).toArrow())
    frequency = np.zeros(1 << RARITY_BITS, np.int64)
    frequency[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            token = lists.flatten().to_numpy()
            size = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), size)
            bucket = token.view(np.uint64) >> np.uint64(64 - RARITY_BITS)
            order = np.lexsort((token, shared.value[bucket.astype(np.int64)], row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            listed = place < batch.column(2).to_numpy()[row]
            others = [c.take(pa.array(row[listed])) for c in batch.columns[:3]]
            yield pa.RecordBatch.from_arrays([*others, pa.array(token[order[listed]])],
                                             ["id", "n", "needed", "token"])

    return sets.select("id", "n", "needed", "tokens").mapInArrow(
        rarest, "id long, n long, needed int, token long")


def _subset_links(sets: DataFrame) -> DataFrame:
    """Links among small sets, from the subsets that they have in common.

    Two linked sets both list their intersection.  In the group of a subset of k elements, two
    sets whose sizes allow a link by it are each linked to the group's smallest set as well.
    """
    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, owned, subset = [], [], [], []
            for i, n, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                for k in range(max(1, -(-n * PERCENT // 100)), len(tokens) + 1):
                    for chosen in combinations(tokens, k):
                        ids.append(i)
                        sizes.append(n)
                        owned.append(k)
                        subset.append(np.array(chosen, np.int64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(owned, pa.int64()),
                 pa.array(subset, pa.binary())], ["id", "n", "k", "subset"])

    listed = stored(sets.select("id", "n", "tokens").mapInArrow(
        enumerate_subsets, "id long, n long, k long, subset binary"), "subsets")
    smallest = listed.groupBy("subset").agg(F.min(F.struct("n", "id")).alias("low"))
    return (listed.join(smallest, "subset").where(_linked(F.col("k"), F.col("n"), F.col("low.n")))
            .select(F.col("id").alias("a"), F.col("low.id").alias("b")))


def _cheap_to_enumerate(keys: DataFrame, lists: DataFrame) -> int:
    """The largest set size up to which listing subsets costs less than scanning lists."""
    scans = dict(keys.where(F.col("n") <= MOST_ENUMERATED).join(lists, "token").groupBy("n")
                 .agg(F.sum("length") / F.count_distinct("id")).collect())  # ten rows at most
    most = 0
    for n in range(1, MOST_ENUMERATED + 1):
        if sum(comb(n, k) for k in range(-(-n * PERCENT // 100), n + 1)) > scans.get(n, np.inf):
            break
        most = n
    return most


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"),
                                 F.col("tokens").alias(f"t{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_linked(F.size(F.array_intersect("ta", "tb")), F.col("na"), F.col("nb")))
            .select("a", "b"))


def _with_other(rows: DataFrame, on: list[str], condition: Column) -> DataFrame:
    """``rows`` joined with themselves; the partner's columns start with ``other_``."""
    other = rows.select(*on, *[F.col(c).alias(f"other_{c}") for c in rows.columns if c not in on])
    return rows.join(other, on).where(condition)


def _references(entries: DataFrame) -> DataFrame:
    """``id, n, component, reference`` for each set that is on the lists ``entries``.

    The reference is the set of a similar size that has the longest lists among all sets met on
    the lists, so that near copies of one text agree on a text in their midst.
    """
    lengths = entries.groupBy("token").agg(F.count(F.lit(1)).alias("length"))
    weights = entries.join(lengths, "token").groupBy("id").agg(F.sum("length").alias("weight"))
    top = (entries.join(weights, "id").groupBy("token")
           .agg(F.max(F.struct("weight", "id", "n")).alias("top")))
    fits = _linked(F.least("n", "top.n"), F.col("n"), F.col("top.n"))
    return (entries.join(top, "token").groupBy("id", "n", "component")
            .agg(F.max(F.when(fits, F.col("top"))).alias("top"))
            .select("id", "n", "component", F.coalesce("top.id", "id").alias("reference")))


def _differences(sets: DataFrame, references: DataFrame) -> DataFrame:
    """Each set as its difference from the reference: ``id, n, component, reference, gap, differing``.

    Two sets with the same reference have as many elements in common as their gaps and common
    differences say: they are linked if 2 * (100 + PERCENT) * common differences >= the sum of
    their gaps.  Elements that the reference lacks come first, since few other sets have them.
    """
    base = sets.select(F.col("id").alias("reference"), F.col("tokens").alias("base"))
    both = 100 + PERCENT
    same = F.size(F.array_intersect("tokens", "base"))
    return (references.join(sets.select("id", "tokens"), "id").join(base, "reference")
            .select("id", "n", "component", "reference",
                    (2 * PERCENT * F.col("n") - 2 * both * same + both * F.size("base")).alias("gap"),
                    F.concat(F.array_except("tokens", "base"), F.array_except("base", "tokens"))
                    .alias("differing")))


def _pairs_by_difference(differences: DataFrame, open_pair: Column) -> DataFrame:
    """Pairs ``a, b`` that may be linked and have the same reference.

    Sets whose gaps add up to 0 or less are linked, and then both are linked with the set of the
    smallest gap, which is paired with each of them.  All others must share a difference.  The
    first that they share leaves enough behind it in both sets, or the two aren't linked.
    """
    differences = stored(differences, "differences")
    closest = differences.groupBy("reference").agg(F.min(F.struct("gap", "id", "component")).alias("closest"))
    known = differences.join(closest, "reference")
    direct = (known.where((F.col("gap") + F.col("closest.gap") <= 0)
                          & (F.col("component") != F.col("closest.component")))
              .select(F.col("id").alias("a"), F.col("closest.id").alias("b")))
    unit = 2 * (100 + PERCENT)
    listed = (known.select("id", "n", "component", "reference", "gap", "closest",
                           F.size("differing").alias("size"), F.posexplode("differing").alias("place", "token"))
              .withColumn("left", F.col("size") - F.col("place"))
              .where(unit * F.col("left") >= F.col("gap") + F.col("closest.gap"))
              .select("id", "n", "component", "reference", "gap", "left", "token"))
    gaps = F.col("gap") + F.col("other_gap")
    shared = _with_other(stored(listed, "difference-lists"), ["reference", "token"],
                         open_pair & (gaps > 0) & (unit * F.least("left", "other_left") >= gaps))
    return direct.unionAll(shared.select("id", "other_id"))


def _pairs_by_list(entries: DataFrame, open_pair: Column) -> DataFrame:
    """Pairs ``a, b`` that may be linked and have different references."""
    pairs = _with_other(entries, ["token"], open_pair & (F.col("reference") != F.col("other_reference"))
                        & _possible(F.least("needed", "other_needed"), "n", "other_n"))
    return (pairs.groupBy(F.col("id").alias("a"), F.col("other_id").alias("b"), "n", "other_n").count()
            .where(_possible(F.col("count"), "n", "other_n")).select("a", "b"))


def link_near_duplicates(documents: DataFrame, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``documents``.

    The component is the smallest key reachable by links, the row's own included.  NULL and empty
    texts have no shingles and link with nothing; a text of fewer than five words is one
    shingle.  Repeated rows share a component.  Keys should be unique integers: rows without a
    key, or with a key that stands for several different texts, keep their own key as component.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    digests = stored(shingle_digests(texts), "shingle-digests")
    total = digests.agg(F.sum("n")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // RANGE_SHINGLES + 1)

    certain = (digests.where("id is not null").groupBy("id")
               .agg(F.min(F.struct("n", "h1", "h2")).alias("set"),
                    F.max(F.struct("n", "h1", "h2")).alias("other"))
               .where("set = other and set.n > 0").select("id", "set.*"))
    classes = stored(certain.groupBy("n", "h1", "h2").agg(F.min("id").alias("first")), "classes")

    shared = shared_shingles(texts.where("id is not null"), ranges)
    own = F.size("tokens")
    sets = stored(shared.groupBy("id").agg(F.collect_set("token").alias("tokens"))
                  .join(classes.select(F.col("first").alias("id"), "n"), "id")
                  .withColumn("tokens", F.array_sort("tokens"))
                  .withColumn("needed", _keys_needed(F.col("n")) - (F.col("n") - own).cast("int"))
                  .where("needed > 0"), "shared-sets")

    keys = stored(_list_entries(sets), "list-entries")
    pivots = {"lowest": F.min("id"), "highest": F.max("id")} | {
        f"random{k}": F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(2)}
    lists = stored(keys.groupBy("token").agg(F.count(F.lit(1)).alias("length"), *[
        x.alias(name) for name, x in pivots.items()]).where("length > 1"), "lists")
    small = _cheap_to_enumerate(keys, lists)

    # Of each kind of pivot, a set is compared with the one that most of its lists agree on.
    entries = keys.join(lists, "token")
    chosen = [entries.where(F.col("id") != F.col(name))
              .groupBy(F.col("id").alias("a"), F.col(name).alias("b")).count()
              .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")) for name in pivots]
    links = stored(_subset_links(sets.where(F.col("n") <= small)).unionAll(
        _verified(reduce(DataFrame.unionAll, chosen).distinct(), sets)), "near-links")
    found = stored(connected_components(links), "components")

    # What is left to compare: pairs of one list that are not yet in one component.
    entries = (keys.join(found, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = (entries.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("token"))
    entries = stored(entries.join(mixed, "token"), "open-entries")
    references = stored(_references(entries), "references")
    open_pair = ((F.col("component") < F.col("other_component"))
                 & ((F.col("n") > small) | (F.col("other_n") > small)))
    pairs = _pairs_by_difference(_differences(sets, references), open_pair).unionAll(
        _pairs_by_list(entries.join(references.drop("n", "component"), "id"), open_pair)).distinct()
    late = stored(_verified(pairs, sets), "late-links")
    if not late.isEmpty():
        found = stored(connected_components(links.unionAll(late)), "components")

    named = classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "h1", "h2", F.coalesce("component", "first").alias("component"))
    unique = certain.select("id").withColumn("linked", F.lit(True))
    return (digests.join(unique, "id", "left").join(named, ["n", "h1", "h2"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("linked"), F.col("component")).otherwise(F.col("id"))
                    .alias("component_id")))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` with one document of each component: the one with the smallest key.

    Rows without a key stay, and so do all rows that share the smallest key.
    """
    copies = stored(link_near_duplicates(documents, key).where(F.col("component_id") < F.col(key))
                    .select(F.col(key).alias("__copy")).distinct(), "copies")
    return documents.join(copies, documents[key] == copies["__copy"], "left_anti")
