"""64-bit SimHash fingerprints (Charikar, 2002) and the search for near ones (Manku et al., 2007).

Everything here is built-in expressions, aggregations and joins.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.corpus import stored, temporary_store, texts
from freshet.operators.grouping import summarize
from freshet.operators.skew import lookup_join

FINGERPRINT_BITS = 64

# A word weighs its length up to this, so that one link or encoded blob can't outvote a text.
_MAX_WORD_WEIGHT = 12

_LANE_BITS = FINGERPRINT_BITS // 2


def extract_weighted_terms(docs: DataFrame) -> DataFrame:
    """Each document's distinct lower-case words as `term`, with their length as `weight`.

    Longer words are rarer, so this damps function words without statistics of the corpus, and a
    fingerprint depends on its text alone. A null or wordless text has one term of no weight.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+"))
    terms = texts(docs).select("doc_id", F.explode_outer(words).alias("term"))
    return terms.withColumn(
        "weight", F.least(F.length("term"), F.lit(_MAX_WORD_WEIGHT))
    )


def simhash(terms: DataFrame) -> DataFrame:
    """The `fingerprint` of each `doc_id`, from its `term`s and their whole, non-negative `weight`s.

    A term votes with its weight for the bits that its hash sets and against the others. A tied bit
    is 0, so a document without weight has fingerprint 0. Rows that share an id vote together, and
    repeating them changes nothing. The weights of one id must add up to less than 2 ** 31.

    Each sum tallies two bits in its two halves, and a document's votes are summed where it is read.
    """
    lanes = f"{1 << _LANE_BITS | 1}L"
    tallies = summarize(
        terms.selectExpr(
            "doc_id", "xxhash64(term) AS bits", "CAST(weight AS BIGINT) AS weight"
        ),
        ["doc_id"],
        "sum(weight) AS total",
        *(
            f"sum(weight * (shiftright(bits, {n}) & {lanes})) AS for_{n}"
            for n in range(_LANE_BITS)
        ),
    )
    carried = (
        f"IF(2 * (shiftright(for_{bit % _LANE_BITS}, {bit // _LANE_BITS * _LANE_BITS}) & {2**_LANE_BITS - 1}L) > total,"
        f" shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return tallies.selectExpr("doc_id", f"{' | '.join(carried)} AS fingerprint")


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """`doc_id` and the `fingerprint` of its whole text. Equal texts have equal fingerprints.

    Null and empty texts have fingerprint 0. There is one row per id, null being one, however often
    its row is repeated. Other columns are ignored, and no rows give no rows.
    """
    return simhash(extract_weighted_terms(docs))


def hamming_similarity(left: str, right: str) -> Column:
    """The share of bits in which two fingerprints agree: about one half for unrelated texts."""
    return 1 - F.bit_count(F.col(left).bitwiseXOR(F.col(right))) / FINGERPRINT_BITS


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """For each permuted table, the bits of the blocks that its permutation moves to the front.

    Fingerprints that differ in `radius` bits agree in at least `key_blocks` of `radius +
    key_blocks` blocks, so they meet in at least one table.
    """
    count = radius + key_blocks
    blocks = [
        2 ** (FINGERPRINT_BITS * (n + 1) // count)
        - 2 ** (FINGERPRINT_BITS * n // count)
        for n in range(count)
    ]
    return [
        (sum(front) + 2**63) % 2**64 - 2**63
        for front in combinations(blocks, key_blocks)
    ]


def find_similar_fingerprints(
    prints: DataFrame, radius: int = 3, key_blocks: int = 3, part_rows: int = 512
) -> DataFrame:
    """Each distinct `fingerprint` that has others within `radius` bits, and all those as `near`.

    Copies are one entry and nulls take no part, so a list is bounded by the size of the Hamming
    ball. A crowded bucket is cut into parts of about `part_rows` that meet two at a time.
    More `key_blocks` mean more tables with emptier buckets.
    """
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in table_masks(radius, key_blocks))
    )
    with temporary_store(prints.sparkSession) as store:
        distinct = store(prints.select("fingerprint").dropna().distinct())
        entries = distinct.select(
            "fingerprint", F.explode(masks).alias("mask")
        ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
        sizes = summarize(entries, ["bucket"], "count(*) AS size").where("size > 1")
        shared = store(sizes.selectExpr("bucket", f"ceil(size / {part_rows}) AS parts"))
        at_most = distinct.count() * len(table_masks(radius, key_blocks))
        members = lookup_join(
            entries, shared, ["bucket"], spread_by=["fingerprint"], at_most=at_most
        )
        keys = ["bucket", "parts", "pmod(xxhash64(fingerprint), parts) AS own"]
        parts = store(summarize(members, keys, "collect_list(fingerprint) AS members"))

        every = "explode(sequence(0L, parts - 1))"
        asking = parts.selectExpr(
            "bucket", "own AS here", f"{every} AS there", "members"
        )
        asked = parts.selectExpr(
            "bucket", f"{every} AS here", "own AS there", "members AS others"
        )
        within = f"filter(others, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {radius})"
        found = (
            asking.join(asked, ["bucket", "here", "there"])
            .selectExpr("explode(members) AS fingerprint", "others")
            .selectExpr("fingerprint", f"{within} AS near")
        )
        merged = "sort_array(array_distinct(flatten(collect_list(near)))) AS near"
        return stored(summarize(found, ["fingerprint"], merged).where("size(near) > 0"))
