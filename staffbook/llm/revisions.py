"""Compare versions of texts by sketches of their paragraphs, with DataFrame functions only.

A text is a set of digests, one for each run of up to 16 words of a paragraph.
Runs are counted from the start of the paragraph, so a word put in or taken out
changes all digests from there to the paragraph's end, and a paragraph of fewer
than 32 words shares nothing with a version whose second half is rewritten.
An invertible Bloom lookup table holds such a set in three subtables: each digest
is added to one cell of each, which keeps a count and the XOR of the digests and
of their checksums. The difference of two tables holds only what the texts do
not share. A cell with a single digest left gives it away; taking it out of its
two other cells lays open the next ones, until all differing digests are known.
Where cells remain, the pair is tried again with larger tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.llm.batches import unique_texts
from staffbook.operators.lookup import broadcast_if_few
from staffbook.operators.ranking import ranked_with_total
from staffbook.sources.workspace import shared_dir

# Up to 16 words with the space after them, and the line ends after the last.
PART = r"(?:\S++[^\S\n]*+){1,16}+\n*+"
ROUNDS = 12
LEAST_CELLS = 16
# So many digests are compared in one task; each takes up a few kilobytes while its cells are summed.
TASK_DIGESTS = 200_000


def digests(text: Column) -> Column:
    """The distinct digests of a text's parts; empty for a null text."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PART), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def fingerprint(parts: Column) -> Column:
    """A text's table folded into a single cell: the count, and the XOR of digests and of checksums, in hex."""
    start = F.struct(F.lit(0).cast("bigint").alias("digest"), F.lit(0).cast("bigint").alias("check"))
    cell = F.aggregate(parts, start, lambda c, x: F.struct(
        c["digest"].bitwiseXOR(x).alias("digest"), c["check"].bitwiseXOR(F.xxhash64(x)).alias("check")))
    return F.concat_ws("-", F.lower(F.hex(F.size(parts))), F.lower(F.hex(cell["digest"])), F.lower(F.hex(cell["check"])))


def _place(digest: Column, table: int, cells: Column) -> Column:
    """The cell of a digest in one of the three subtables, each of ``cells`` cells, a power of two."""
    within = F.shiftrightunsigned(digest, 21 * table).bitwiseAND((cells - 1).cast("bigint"))
    return (within + cells * table).cast("int")


def _decode(pairs: DataFrame, growth: int) -> DataFrame:
    """``id``, ``pair``, the number of differing digests found, and whether some remain."""
    cells = F.pow(F.lit(2), F.ceil(F.log2((F.size("a") + F.size("b") + 1) * growth / 2))).cast("int")
    rows = pairs.select("id", "pair", F.greatest(F.lit(LEAST_CELLS), cells).alias("cells"), F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("a").alias("parts")), F.struct(F.lit(-1).alias("n"), F.col("b").alias("parts")),
    )).alias("side"))
    rows = rows.select("id", "pair", "cells", F.col("side.n").alias("n"), F.explode("side.parts").alias("digest"))
    rows = rows.select("id", "pair", "cells", "n", "digest", F.xxhash64("digest").alias("check"), F.explode(
        F.array(*[_place(F.col("digest"), t, F.col("cells")) for t in range(3)])).alias("cell"))

    def summed(some: DataFrame) -> DataFrame:
        return some.groupBy("id", "pair", "cell").agg(
            F.max("cells").alias("cells"), F.sum("n").cast("int").alias("n"),
            F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"),
        ).filter("n <> 0 or digest <> 0 or check <> 0")

    def cell(place: Column, n: Column, digest: Column, check: Column) -> Column:
        return F.struct(place.alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"))

    digest, check, n, size = F.col("digest"), F.col("check"), F.col("n"), F.col("cells")
    none = F.lit(0).cast("bigint")
    rows = summed(rows)
    for turn in range(ROUNDS):
        # One subtable at a time, so that no digest is taken out twice. Cell -1 counts those found.
        table = turn % 3
        single = (F.abs(n) == 1) & (check == F.xxhash64(digest)) & (F.col("cell") == _place(digest, table, size))
        found = F.array(cell(F.lit(-1), F.lit(1), none, none), *[
            cell(_place(digest, t, size), -n, digest, check) for t in range(3) if t != table])
        rows = summed(rows.select("id", "pair", "cells", F.explode(
            F.when(single, found).otherwise(F.array(cell(F.col("cell"), n, digest, check)))).alias("c"),
        ).select("id", "pair", "cells", "c.*"))
    return rows.groupBy("id", "pair").agg(
        F.sum(F.when(F.col("cell") == -1, n).otherwise(0)).alias("differing"), F.max(F.col("cell") >= 0).alias("left"))


def differing(pairs: DataFrame) -> DataFrame:
    """How many digests are in only one of the arrays ``a`` and ``b`` of each row (``id``, ``pair``).

    Pairs without differences are not returned. Rows must be distinct in
    ``id`` and ``pair``, and the digests within an array too.
    """
    shared_dir(pairs.sparkSession)
    done, growth = None, 1
    while True:
        digests_left = pairs.agg(F.sum(F.size("a") + F.size("b"))).first()[0] or 0
        # Partitioned by id, the cells of a pair are summed without moving them.
        dealt = pairs.repartition(digests_left * growth // TASK_DIGESTS + 1, "id")
        found = _decode(dealt, growth).checkpoint()
        solved = found.filter("not left").select("id", "pair", "differing")
        done = solved if done is None else done.unionByName(solved)
        failed = found.filter("left").select("id", "pair")
        if failed.isEmpty():
            return done
        # Only the pairs that are tried again are kept for it and moved again.
        pairs, growth = pairs.join(broadcast_if_few(failed), ["id", "pair"], "left_semi").checkpoint(), growth * 4


def compare_revisions(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare each text with an edited version of it and with the next document's text.

    In the edited version, the second half of the characters (rounded down)
    gives way to the beginning of the next document, as long or all of it; after
    the last document comes the first. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, and ``near_edited`` and ``near_next``:
    twice the shared digests over all digests of the two texts, 1 for two
    texts without any. A null text is empty. Ids should be unique: of rows that
    repeat one, the greatest text is taken; rows without an id are left out.
    """
    shared_dir(documents.sparkSession)
    known = unique_texts(documents, key, text)
    ranked, total = ranked_with_total(known.select("id", F.char_length("text").alias("n")), [F.col("id")], "rank")
    before = ranked.select((F.col("rank") % max(total, 1) + 1).alias("rank"), F.col("id").alias("for"), F.col("n").alias("for_n"))
    linked = known.join(ranked.join(before, "rank").select("id", "n", "for", "for_n"), "id")
    half = F.floor(F.col("n") / 2).cast("int")
    following = linked.select(
        F.col("for").alias("id"), F.left("text", F.floor(F.col("for_n") / 2).cast("int")).alias("head"),
        digests(F.col("text")).alias("next"))
    edited = linked.select("id", "text", "n").join(following, "id").withColumn(
        "edited", F.concat(F.left("text", F.col("n") - half), "head"))
    sets = edited.select(
        "id", F.col("n").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("edited"), "next").checkpoint()
    pairs = sets.select("id", F.explode(F.array(
        F.struct(F.lit(0).alias("pair"), F.col("own").alias("a"), F.col("edited").alias("b")),
        F.struct(F.lit(1).alias("pair"), F.col("own").alias("a"), F.col("next").alias("b")),
    )).alias("p")).select("id", "p.*")
    counts = differing(pairs).groupBy("id").agg(*[
        F.max(F.when(F.col("pair") == k, F.col("differing"))).alias(f"differing{k}") for k in (0, 1)])

    def near(other: str, k: int) -> Column:
        both = F.size("own") + F.size(other)
        return F.when(both == 0, 1.0).otherwise(1 - F.coalesce(f"differing{k}", F.lit(0)) / both)

    return sets.join(counts, "id", "left").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"), near("edited", 0).alias("near_edited"),
        near("next", 1).alias("near_next"))
