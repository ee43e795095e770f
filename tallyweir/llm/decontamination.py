"""Finding benchmark text in a training corpus with a positional inverted index.

The index is built once, without a shuffle: each input partition becomes a segment whose postings are
grouped by term. A phrase is then looked up from its rarest term. Each of that term's postings, moved back
by the term's offset in the phrase, proposes a start, and the other terms' postings must confirm it. The
second rarest term rules out nearly all proposals, so the long lists of common terms are only joined for
the few documents that remain. Everything is done with built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyweir.llm.documents import document_key, drop_documents
from tallyweir.llm.scratch import stored
from tallyweir.operators.lookup import LookupTable, lookup_join
from tallyweir.operators.shaping import evaluate_once
from tallyweir.session import materialize

NGRAM_SIZE = 10
# Words lie between ASCII characters other than letters and digits. Java matches a list much faster than ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)
# No word is empty, so the empty term can mark where each document ends.
END_TERM = ""
_BLOCK_BITS = 5


def _words(text: str) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATOR_PATTERN), "")


def _fold_case(word: Column) -> Column:
    """Lower-case A-Z only. `lower` is much the faster, but would also change other letters."""
    exact = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(exact)


def build_index(docs: DataFrame) -> DataFrame:
    """The postings (term, doc_id, text_hash, position) of all words, ready to be written and searched.

    Each row of `docs` also gets a posting of `END_TERM`, whose position is its number of words.
    """
    # As a plain projection, the text's hash would be computed again for each of its words.
    keyed = evaluate_once(docs.select("doc_id", "text"), "doc", document_key())
    words = concat(_words("text"), array(lit(END_TERM)))
    postings = keyed.select("doc.*", posexplode(words).alias("position", "word"))
    postings = postings.select(
        _fold_case(col("word")).alias("term"), "doc_id", "text_hash", "position"
    )
    # Any order of terms keeps a posting list together, and a short number sorts much faster than a string.
    return postings.sortWithinPartitions(shiftrightunsigned(F.hash("term"), 8))


def extract_benchmark_ngrams(
    benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """The distinct (item, phrase) for every `window` consecutive words of an item; a shorter item is one phrase.

    `item` is the item's id as text, empty for null. An item without words has no phrases.
    """
    item = coalesce(col("item_id").cast("string"), lit("")).alias("item")
    items = benchmark.select(
        item, explode(array(transform(_words("text"), _fold_case))).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    return (
        items.filter(size("words") > 0)
        .select("item", explode(phrases).alias("phrase"))
        .distinct()
    )


@stored
def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Every match in a stored index of the `phrase`s, which are terms joined by one space.

    Returns doc, phrase, start, end and distance. Distance 0 is an exact match of the words from `start` up
    to `end`. In a proximity match, every term stands at most `distance`, and so at most `slop`, positions
    from where the phrase's rarest term would have it.
    """
    numbered = materialize(
        phrases.select("phrase")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    terms = numbered.select(
        "phrase_id", posexplode(split("phrase", " ")).alias("offset", "term")
    )
    counted = lookup_join(
        terms, _lookup_postings(index, terms).groupBy("term").count(), ["term"]
    )
    by_rarity = sort_array(collect_list(struct("count", "offset", "term")))
    plans = (
        counted.groupBy("phrase_id")
        .agg(by_rarity.alias("terms"))
        .filter(col("terms")[0]["count"].isNotNull())
    )
    plans = materialize(plans)

    def terms_ranked(first: int, last: Column | int) -> DataFrame:
        """A phrase too short to have such terms is asked for its commonest again."""
        chosen = F.slice(
            "terms",
            least(lit(first), size("terms")),
            greatest(lit(last - first + 1), lit(1)),
        )
        return plans.select(
            "phrase_id", size(chosen).alias("needed"), inline(chosen)
        ).drop("count")

    rarest = LookupTable(terms_ranked(1, 1), ["term"], stored=True).join(index, "inner")
    start = (col("position") - col("offset")).alias("start")
    proposals = rarest.select(
        "doc_id", "text_hash", "phrase_id", start, lit(0).alias("distance")
    ).distinct()
    likely = materialize(
        _intersect_postings(proposals, terms_ranked(2, 2), index, slop)
    )
    in_likely_documents = lookup_join(
        index, likely.select("text_hash").distinct(), ["text_hash"], "left_semi"
    )
    matches = _intersect_postings(
        likely, terms_ranked(3, size("terms")), in_likely_documents, slop
    )
    end = col("start") + size(split("phrase", " "))
    named = LookupTable(numbered, ["phrase_id"], stored=True).join(matches, "inner")
    return named.select(
        struct("doc_id", "text_hash").alias("doc"),
        "phrase",
        "start",
        end.alias("end"),
        "distance",
    )


def _lookup_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    return lookup_join(index, terms.select("term").distinct(), ["term"], "left_semi")


def _intersect_postings(
    proposals: DataFrame, terms: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """The proposed starts for which each of the phrase's `terms` has a posting within `slop` of its place.

    Lists are joined on blocks of positions, so a probe meets few postings however often a document
    repeats the term, and no term or document is a hot key.
    """
    probes = LookupTable(terms, ["phrase_id"], stored=True).join(proposals, "inner")
    expected = col("start") + col("offset")
    blocks = sequence(
        shiftright(expected - slop, _BLOCK_BITS),
        shiftright(expected + slop, _BLOCK_BITS),
    )
    postings = _lookup_postings(index, terms).withColumn(
        "block", shiftright("position", _BLOCK_BITS)
    )
    postings = postings.toDF(
        *(name if name == "position" else f"posted_{name}" for name in postings.columns)
    )
    same_place = [
        col(name) == col(f"posted_{name}") for name in ("text_hash", "block", "term")
    ]
    moved = F.abs(col("position") - expected)
    confirmed = probes.withColumn("block", explode(blocks)).join(
        postings.hint("merge"),
        [*same_place, col("doc_id").eqNullSafe(col("posted_doc_id")), moved <= slop],
    )
    proposal = ["doc_id", "text_hash", "phrase_id", "start"]
    distance = F.min(greatest("distance", moved)).alias("distance")
    nearest = confirmed.groupBy(*proposal, "needed", "offset").agg(distance)
    totals = nearest.groupBy(*proposal, "needed").agg(
        count("*").alias("found"), F.max("distance").alias("distance")
    )
    return totals.filter(col("found") == col("needed")).select(*proposal, "distance")


@stored
def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE, slop: int = 0
) -> DataFrame:
    """For each row of `docs`, what it shares with the `benchmark_windows` of a table of item_id and text.

    Returns doc, n_words, n_hit (words inside exact matches), items (those matched exactly, sorted) and
    near_items (those matched only within `slop`). A null text has no words and a long one is indexed whole.
    Null ids and repeated rows each get their row, other columns are ignored, and an empty table on either
    side gives no matches.
    """
    index = materialize(build_index(docs))
    windows = LookupTable(extract_benchmark_ngrams(benchmark, window), ["phrase"])
    matches = find_phrases(index, windows.rows, slop)

    exact = col("distance") == 0
    earlier = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(earlier)), lit(0)
    )
    hits = (
        matches.filter(exact)
        .select("doc", new_words.alias("n"))
        .groupBy("doc")
        .agg(F.sum("n").alias("n_hit"))
    )
    uses = windows.join(
        matches.groupBy("doc", "phrase").agg(F.min("distance").alias("distance")),
        "inner",
    )
    listed = [
        collect_set(when(exact, col("item"))).alias("items"),
        collect_set("item").alias("any"),
    ]
    items = uses.groupBy("doc").agg(*listed)

    ends = index.filter(col("term") == END_TERM)
    lengths = ends.select(
        struct("doc_id", "text_hash"), col("position").cast("bigint")
    ).toDF("doc", "n_words")
    return lookup_join(lengths, items.join(hits, "doc", "left"), ["doc"]).select(
        "doc",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        sort_array(coalesce("items", array())).alias("items"),
        sort_array(coalesce(array_except("any", "items"), array())).alias("near_items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE, slop: int = 0
) -> DataFrame:
    """The rows, with all their columns, for which `contamination` finds no exact or near item."""
    found = contamination(docs, benchmark, window, slop)
    return drop_documents(
        docs, document_key(), found.filter(size("items") + size("near_items") > 0)
    )
