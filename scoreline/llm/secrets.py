"""Secrets in texts, told from copied examples by who else owns them.

Every candidate value is hashed and counted over the whole corpus by distinct
repositories and owners.  A value that many owners have is a documentation
example that was copied around; a value that stays with its owner and looks
random is treated as live.  Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.sizing import broadcast_if_small
from scoreline.session import shared_root, table_path

#: Kinds in order, each with its pattern and the least length of its value.
#: The last group of a pattern is the value.
PATTERNS = {
    "assign": (r"""(?:(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
    "vendor": (r"((?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza|eyJ)[A-Za-z0-9_.-]+)", 24),
}
#: Kinds that are reported whatever the ownership of their values.
BASE_KINDS = ("assign", "access", "hex")
#: A cheap test that every match of a kind passes.
_HINTS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
          "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}",
          "vendor": r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza|eyJ)[A-Za-z0-9_.-]{20}"}
#: A value that this many owners have is a copied example.
EXAMPLE_OWNERS = 5
#: Neighbouring letters that words do not have, or hardly ever.
_UNLIKELY = ("[Bb][qx]|[Cc][bfgjpvwx]|[DdGgHhKkLlMmPpTt]x|[DdFfGgHhKkMmPpTtWwYyZz]q|[Ff][vxz]|[Gg]v|[Jj][b-df-hj-np-tv-z]"
             "|[Qq][a-tv-z]|[Ss]x|[Vv][b-df-hj-kmnpqtwxz]|[Ww][vx]|[Xx][dgjkmnrvxz]|[Zz][jx]")
MASK = "[secret]"


def _spans(kind: str) -> Column:
    """Matches of a kind as an array of (start, kind, end, value), in code points.

    The text is read as gaps and matches, whose lengths add up to positions.
    ``\\G`` ties each gap to the previous match, so the text is read once.
    """
    pattern, least = PATTERNS[kind]
    text = F.col("text")
    tiled = F.lit(rf"\G(?s)(.*?)({pattern})")
    parts = F.arrays_zip(*[F.regexp_extract_all(text, tiled, F.lit(i)).alias(name)
                           for i, name in enumerate(("gap", "found", "value"), 1)])
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["found"])
        span = F.struct(start.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("kind"),
                        end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(part["value"]) >= least,
                                                F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)
    return F.when(text.rlike(_HINTS[kind]), found["spans"]).otherwise(empty)


def _looks_random(value: Column) -> Column:
    """Digits and letters mixed, and at least ten different characters."""
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 10))


def _looks_chosen(value: Column) -> Column:
    """Whether an assigned value of any length is more than plain words or a round number.

    Digits count with letters beside them or with three different characters.
    Values without digits count if their capitals come too often for joined
    names (``userId``), if they have no vowel or if their letters do not go
    together.  A password that is itself an ordinary word cannot be told from one.
    """
    letters = F.regexp_replace(value, "[^A-Za-z]", "")
    capitals = F.regexp_count(value, F.lit("[A-Z]+"))
    spelled = F.when(value == F.upper(value), F.lower(value)).otherwise(value)
    return F.when(value.rlike("[0-9]"), value.rlike("[A-Za-z]") | (F.size(F.array_distinct(F.split(value, ""))) >= 3)
                  ).otherwise((F.length(letters) >= 6) & (
                      ((capitals > 1) & (F.length(letters) < 3 * capitals) & value.rlike("[a-z]"))
                      | ~value.rlike("(?i)[aeiouy]") | spelled.rlike(_UNLIKELY)))


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document: doc_id, text_hash and ``spans``.

    ``spans`` is an array of (start, kind, end, live), ordered by start and
    kind, with ends exclusive and all positions in code points.  ``live`` says
    that the value looks random (for assigned values: not like plain words) and that fewer than ``EXAMPLE_OWNERS`` owners
    have it; values found in one repository only have one owner.  Kinds beyond
    ``BASE_KINDS`` are reported only if live.  A null text counts as empty; a
    null owner or repository counts as none.  ``text_hash`` is ``xxhash64`` of
    the text.  Only ``text`` and the named columns are read.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"),
        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "repository", "owner",
        F.array_sort(F.concat(*map(_spans, PATTERNS))).alias("found")).checkpoint()
    candidates = (rows.where(F.size("found") > 0)
                  .select("row", "repository", "owner", F.explode("found").alias("span"))
                  .withColumn("value_hash", F.sha2("span.value", 256)))
    # Distinct owners by two groupings, so a value that half the corpus has is
    # reduced in every task first.
    copied = (candidates.groupBy("value_hash", "owner")
              .agg(F.min("repository").alias("low"), F.max("repository").alias("high"))
              .groupBy("value_hash")
              .agg(F.count("owner").alias("owners"), F.min("low").alias("low"), F.max("high").alias("high"))
              .where((F.col("owners") >= EXAMPLE_OWNERS) & (F.col("low") != F.col("high")))
              .select("value_hash", F.lit(True).alias("copied")))
    base = [list(PATTERNS).index(kind) for kind in BASE_KINDS]
    judged = (candidates.join(broadcast_if_small(copied), "value_hash", "left")
              .select("row", F.struct("span.start", "span.kind", "span.end",
                                      (F.col("copied").isNull() & (
                                          _looks_random(F.col("span.value"))
                                          | (F.col("span.kind") == list(PATTERNS).index("assign"))
                                          & _looks_chosen(F.col("span.value"))))
                                      .alias("live")).alias("span"))
              .where(F.col("span.kind").isin(base) | F.col("span.live"))
              .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
    return rows.join(judged, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def mask_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``documents`` with every live secret replaced by a marker; no row is dropped.

    ``n_chars``, where present, follows the new length.  Overlapping spans
    become one marker.  Copied examples and all other text stay as they are.
    """
    # Longer than any column of the documents, so the names are free.
    secret_doc, secret_text, secret_spans = ("_".join([*documents.columns, part]) for part in ("doc", "text", "spans"))
    found = (find_secrets(documents, repository, owner)
             .select(F.col("doc_id").alias(secret_doc), F.col("text_hash").alias(secret_text),
                     F.filter("spans", lambda s: s["live"]).alias(secret_spans))
             .where(F.size(secret_spans) > 0).dropDuplicates([secret_doc, secret_text]))
    marked = documents.join(
        broadcast_if_small(found),
        documents["doc_id"].eqNullSafe(F.col(secret_doc)) & (F.xxhash64(documents["text"]) == F.col(secret_text)),
        "left")
    text = documents["text"]

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], gap, F.lit(MASK))).otherwise(done["text"]).alias("text"))

    masked = F.aggregate(secret_spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
    hit = F.col(secret_spans).isNotNull()
    changed = {"text": F.when(hit, masked).otherwise(text)}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(hit, F.char_length(masked)).otherwise(documents["n_chars"]).cast(
            documents.schema["n_chars"].dataType)
    return marked.select(*[changed[c].alias(c) if c in changed else documents[c] for c in documents.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets over the whole documents table, with counts and positions as text."""
    found = find_secrets(spark.read.parquet(table_path(folder, "documents")))
    names = F.array(*map(F.lit, PATTERNS))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(BASE_KINDS)]
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), live.alias("n_live"))
