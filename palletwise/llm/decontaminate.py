"""Benchmark passages in training documents, found with a positional inverted index.

The index is a stored table of postings (document, position) for every word
that the benchmark uses. For each benchmark phrase the postings of its two
rarest words are shifted by the words' offsets and intersected; what remains is
compared word by word with the document. Documents never meet each other, and
the work follows the number of postings and true matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from palletwise.llm.common import ascii_lower, let, stored

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WINDOW = 10
# Tables up to this many rows of at most a few hundred bytes are broadcast.
SMALL_ROWS = 20_000


def index_words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of digits, letters and non-ASCII characters; none for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def sized(df: DataFrame) -> DataFrame:
    """`df`, marked for broadcast only if it is counted to be small."""
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df


def document_key(doc_id: str, text: str) -> Column:
    """Identity of a document row: its id and text, so that rows sharing an id stay apart."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("h")).alias("doc")


def build_index(docs: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (`doc`, `pos`, `term`) of the words of `vocabulary` (`term`) in all documents, stored."""
    tokens = docs.select(document_key(doc_id, text), F.posexplode(index_words(F.col(text))).alias("pos", "term"))
    return stored(tokens.join(sized(vocabulary), "term").select("doc", "pos", "term"), "postings")


def phrases_of(items: DataFrame, window: int = WINDOW, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct phrases (`phrase`, `words`, `items`): every run of `window` words of an item.

    An item with fewer words is one phrase; an item without words has none.
    """
    last = lambda w: F.greatest(F.size(w) - window, F.lit(0))
    runs = let(
        index_words(F.col(text)),
        lambda w: F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(0), last(w)), lambda i: F.slice(w, i + 1, window))),
    )
    spread = items.select(F.col(item_id).cast("string").alias("item"), F.explode(runs).alias("words"))
    return spread.groupBy("words").agg(F.collect_set("item").alias("items")).select(
        F.xxhash64("words").alias("phrase"), "words", "items"
    )


def _rarest(phrases: DataFrame, index: DataFrame, most: int) -> DataFrame:
    """For each phrase whose words all occur: its `most` rarest words as (`term`, `phrase`, `offset`, `bit`, `all_bits`)."""
    counts = index.groupBy("term").count()
    words = phrases.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("offset", "term"))
    ranked = (
        words.join(counts, "term")
        .groupBy("phrase", "n")
        .agg(F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias("by"))
        .where(F.size("by") == F.col("n"))
        .select("phrase", F.slice("by", 1, most).alias("by"))
    )
    return ranked.select("phrase", F.size("by").alias("k"), F.posexplode("by").alias("i", "w")).select(
        "w.term", "phrase", "w.offset",
        F.expr("shiftleft(1, i)").alias("bit"), F.expr("shiftleft(1, k) - 1").alias("all_bits"),
    )


def candidates(index: DataFrame, phrases: DataFrame, most: int = 2) -> DataFrame:
    """Places (`doc`, `phrase`, `start`) where the rarest words of a phrase stand at the right distance."""
    rare = sized(stored(_rarest(phrases, index, most), "rare_terms"))
    placed = index.join(rare, "term").select("doc", "phrase", (F.col("pos") - F.col("offset")).alias("start"), "bit", "all_bits")
    return (
        placed.where("start >= 0")
        .groupBy("doc", "phrase", "start")
        .agg(F.bit_or("bit").alias("bits"), F.first("all_bits").alias("all_bits"))
        .where("bits = all_bits")
        .select("doc", "phrase", "start")
    )


def proximity_matches(index: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """Places (`doc`, `phrase`, `near`) with all words of a phrase, in any order, within `span` words of a rarest one."""
    rare = stored(_rarest(phrases, index, 1), "rare_terms")
    anchors = index.join(rare, "term").select("doc", "phrase", F.col("pos").alias("near"))
    terms = phrases.select("phrase", F.explode(F.array_distinct("words")).alias("term"))
    sizes = phrases.select("phrase", F.size(F.array_distinct("words")).alias("n"))
    blocks = F.explode(F.array(*[F.floor(F.col("near") / span) + d for d in (-1, 0, 1)])).alias("block")
    wanted = anchors.distinct().select("*", blocks).join(terms, "phrase")
    blocked = index.withColumn("block", F.floor(F.col("pos") / span))
    met = wanted.join(blocked, ["doc", "block", "term"]).where(F.abs(F.col("pos") - F.col("near")) <= span)
    return (
        met.groupBy("doc", "phrase", "near")
        .agg(F.count_distinct("term").alias("found"))
        .join(sizes, "phrase")
        .where("found = n")
        .select("doc", "phrase", "near")
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """`docs` with `n_words`, `n_hit` (words inside a benchmark phrase) and `items` found, sorted.

    Every row of `docs` comes back once, repeated rows included. A NULL text
    has no words; without items, or with items that have no words, nothing is
    hit. Input columns with the names of results are replaced.
    """
    phrases = stored(phrases_of(items, window, item_id, item_text), "phrases")
    index = build_index(docs, phrases.select(F.explode("words").alias("term")).distinct(), doc_id, text)
    places = (
        candidates(index, phrases)
        .join(sized(phrases), "phrase")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "words", "items")).alias("places"))
    )
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), document_key(doc_id, text))
    joined = rows.join(places, rows.doc.eqNullSafe(places.doc), "left").select("row", "places")

    def found(words: Column) -> Column:
        real = F.filter("places", lambda p: F.slice(words, p["start"] + 1, F.size(p["words"])) == p["words"])
        exact = F.coalesce(real, F.array().cast(joined.schema["places"].dataType))
        return let(exact, lambda e: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.transform(e, lambda p: F.sequence(p["start"], p["start"] + F.size(p["words"]) - 1))))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(e, lambda p: p["items"])))).alias("items"),
        ))

    return joined.select("row", let(index_words(F.col(f"row.`{text}`")), found).alias("found")).select("row.*", "found.*")
