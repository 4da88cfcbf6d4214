"""Personal data in texts, and the words that give it away.

Addresses, phone and card numbers are found by their form and masked. Other words of the
document can still tell whose they were. The corpus shows how much: over all documents,
the pointwise mutual information of a word and an entity, as a share of the information
that the entity itself carries, is 1 if the word is met with that entity only, and about 0
for words met anywhere. Words that disclose most of an entity are removed, those that
disclose much of it are generalised to their initial.

All steps are DataFrame functions. Patterns are possessive and begin at the start of a
run, so long runs of letters or digits take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.text import read_table
from graphloom.session import cut_lineage

LOCAL, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A kind's pattern, and a character without which a text can't hold it.
KINDS = {
    "email": (rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[ -]?[0-9])++", ""),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
TERM = "term"
ORDER = [*KINDS, TERM]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Characters on either side of an entity that tell its surroundings apart, so copies of a passage count once.
REACH = 60
# A word must be met with an entity in this many different surroundings to say anything of it.
SUPPORT = 3
# Share of an entity's information from which a word is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.7, 0.9
WORD = r"\p{L}[\p{L}'’-]+"
# A piece between white space that holds one word and signs around it.
BARE = rf"^[^\p{{L}}\p{{N}}@]*+({WORD}+)[^\p{{L}}\p{{N}}@]*+$"


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.when(n.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(True)
    )


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, text): rows equal in all of them are one text with one result."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))


def entities(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, kind, start, end, value, before, after) per entity of ``docs`` (doc_id, text).

    Offsets count code points from 0; the end is exclusive. ``before`` and ``after`` are the
    characters beside the entity. A kind's matches don't overlap each other; those that break
    the kind's rules are dropped.
    """
    tried = []
    for kind, (pattern, sign) in KINDS.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        found = F.when(F.contains("text", F.lit(sign)), found) if sign else found
        tried.append(F.struct(F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"), found.alias("found")))
    hits = _keyed(docs).withColumn("hit", F.explode(F.array(*tried))).filter(F.size("hit.found") > 0)
    # The texts between matches give their places.
    gaps = F.split("text", F.col("hit.pattern"), -1)
    hits = hits.select("doc_id", "digest", "hit.kind", "hit.found", gaps.alias("gaps"))
    beside = F.transform("gaps", lambda g: F.struct(
        F.length(g).alias("size"), F.right(g, F.lit(REACH)).alias("end"), F.left(g, F.lit(REACH)).alias("begin")
    ))
    hits = hits.select("doc_id", "digest", "kind", "found", beside.alias("gaps")).dropDuplicates(["doc_id", "digest", "kind"])
    rows = hits.select("doc_id", "digest", "kind", "gaps", F.posexplode("found").alias("pos", "value")).select(
        "doc_id", "digest", "kind", "pos", "value", F.length("value").alias("size"),
        F.get("gaps", F.col("pos")).alias("gap"), F.get("gaps", F.col("pos") + 1)["begin"].alias("after"),
    )
    end = F.sum(F.col("gap.size") + F.col("size")).over(Window.partitionBy("doc_id", "digest", "kind").orderBy("pos"))
    placed = rows.withColumn("end", end).filter(_valid(F.col("kind"), F.col("value")))
    return placed.select(
        "doc_id", "digest", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value",
        F.col("gap.end").alias("before"), "after",
    )


def mentions(found: DataFrame) -> DataFrame:
    """(doc_id, digest, entity, surroundings) per document and entity in it; found: as ``entities`` gives it.

    ``surroundings`` are the different texts beside the entity there, as sorted hashes.
    """
    entity = F.concat_ws(":", "kind", F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("value", "[^0-9]", ""))
                         .otherwise(F.lower("value")))
    around = F.collect_set(F.xxhash64("before", "after"))
    return found.groupBy("doc_id", "digest", entity.alias("entity")).agg(F.sort_array(around).alias("surroundings"))


def words_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(doc_id, digest, term, start, end) per word of the whole texts of the ``chosen`` (doc_id, digest)."""
    texts = _keyed(docs).join(chosen, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    pieces = texts.select("doc_id", "digest", F.posexplode(F.split("text", r"\s", -1)).alias("pos", "piece"))
    before = Window.partitionBy("doc_id", "digest").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("piece") + 1).over(before), F.lit(0))
    word = F.regexp_extract("piece", BARE, 1)
    start = F.col("at") + F.length(F.regexp_extract("piece", r"^[^\p{L}]*+", 0))
    return pieces.withColumn("at", at).withColumn("word", word).filter("word != ''").select(
        "doc_id", "digest", F.lower("word").alias("term"), start.alias("start"), (start + F.length("word")).alias("end")
    )


def disclosures(docs: DataFrame, mentioned: DataFrame, words: DataFrame) -> DataFrame:
    """(entity, term, share): the share of an entity's information that a word of the same document tells.

    Documents are counted, over the whole corpus; words without enough support have no row.
    """
    times = words.groupBy("doc_id", "digest", "term").agg(F.count("*").cast("int").alias("times"))
    # A word counts for as many surroundings of an entity as the document repeats it.
    met = mentioned.join(times, ["doc_id", "digest"]).select(
        "entity", "term", F.posexplode(F.slice("surroundings", F.lit(1), F.col("times"))).alias("pos", "around")
    )
    pairs = met.groupBy("entity", "term", "around").agg(F.count_if(F.col("pos") == 0).alias("both"))
    pairs = pairs.groupBy("entity", "term").agg(F.sum("both").alias("both"), F.count("*").alias("support"))
    pairs = cut_lineage(pairs.filter(F.col("support") >= SUPPORT))
    by_entity = mentioned.groupBy("entity").agg(F.count("*").alias("with_entity"))
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    by_term = docs.select(F.explode(found).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    every = docs.agg(F.count("*").alias("every"))
    counted = pairs.join(by_entity, "entity").join(by_term, "term").join(F.broadcast(every))  # one row
    own = F.log2(F.col("every") / F.col("with_entity"))
    # Rows of one text count once with an entity, so a pair may seem rarer than its word, never more frequent.
    told = own - F.log2(F.greatest("with_term", "both") / F.col("both"))
    return counted.filter(own > 0).select("entity", "term", (told / own).alias("share"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, kind, start, end, mask) per entity or disclosing word of ``docs`` (doc_id, text).

    ``mask`` is the text to put in its place. A word is marked wherever it stands in a document with
    the entity it discloses.
    """
    found = cut_lineage(entities(docs))
    mentioned = cut_lineage(mentions(found))
    # No word can have support for an entity that has fewer surroundings itself.
    often = mentioned.select("entity", F.explode("surroundings").alias("around")).distinct().groupBy("entity").count()
    mentioned = cut_lineage(mentioned.join(often.filter(F.col("count") >= SUPPORT), "entity", "left_semi"))
    words = cut_lineage(words_of(docs, mentioned.select("doc_id", "digest")))
    told = disclosures(docs, mentioned, words).filter(F.col("share") >= GENERALISE)
    doc = ["doc_id", "digest"]
    at = [*doc, "start", "end"]
    marked = mentioned.join(told, "entity").groupBy(*doc, "term").agg(F.max("share").alias("share"))
    initial = F.concat(F.upper(F.left("term", F.lit(1))), F.lit("."))
    terms = words.join(marked, [*doc, "term"]).select(
        *at, F.lit(TERM).alias("kind"), F.when(F.col("share") >= REMOVE, "[TERM]").otherwise(initial).alias("mask")
    )
    mask = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    return found.select(*at, "kind", mask.alias("mask")).unionByName(terms)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, sanitise: bool = False) -> DataFrame:
    """Personal data of each row of ``docs`` (doc_id, text).

    Returns doc_id, the number of entities of each kind (n_email, n_ip, n_card, n_phone),
    ``base_sha256`` over them, and ``spans``, which lists disclosing words too, each as
    kind:start:end, ordered by start, then kind. With ``sanitise`` also ``clean_text``, the
    text with all spans masked. A null text is an empty one and has no spans; repeated rows
    get equal results. An empty table gives no rows; other columns are ignored.
    """
    rank = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    before = Window.partitionBy("doc_id", "digest").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = personal_spans(docs).withColumn("rank", rank)
    spans = spans.withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
    listed = F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "mask", "done")))
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]
    by_doc = spans.groupBy("doc_id", "digest").agg(*counts, listed.alias("listed"))
    keyed = _keyed(docs) if sanitise else _keyed(docs).drop("text")
    rows = keyed.join(by_doc, ["doc_id", "digest"], "left")
    every = F.coalesce("listed", F.array())
    base = F.filter(every, lambda s: s["kind"] != TERM)
    result = [
        "doc_id",
        *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(every).alias("spans"),
    ]
    return rows.select(*result, *([_masked(every).alias("clean_text")] if sanitise else []))


def _masked(spans: Column) -> Column:
    """The text with a mask for each span; of spans that overlap, the first one's alone."""
    text = F.col("text")
    kept = F.transform(spans, lambda s: F.concat(
        F.substring(text, (s["done"] + 1).cast("int"), F.greatest(s["start"] - s["done"], F.lit(0)).cast("int")),
        F.when(s["start"] >= s["done"], s["mask"]).otherwise(""),
    ))
    last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    return F.concat(F.array_join(kept, ""), F.substring(text, (last + 1).cast("int"), F.length(text)))


def documents_with_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities and disclosing words of all documents."""
    return find_personal_data(read_table(spark, base_dir, "documents"))
