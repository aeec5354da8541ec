"""Documents: ordered Bundles per group and the activity CodeSystem.

A document is assembled from *pieces*: a header, then its entries cut into
chunks of consecutive positions, then a footer.  Chunks are built in
parallel (one task never orders more than ``chunk_size`` entries), and only
chunk texts meet in the final per-document step.  The same pieces feed the
file sink, which streams them into the file without building the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefabric.functions import fhir
from carefabric.functions.text import group_key
from carefabric.functions.xml import value_element
from carefabric.operators.ordering import with_ordinal

DEFAULT_CHUNK = 2048
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
HEADER_PIECE = -1
FOOTER_PIECE = 1 << 40


def ordered_join(df: DataFrame, keys: list[str], pos_col: str, text: Column, sep: str,
                 chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Chunk texts: (keys..., chunk, n, text) with entries joined in position order."""
    chunk = F.floor(F.col(pos_col) / F.lit(chunk_size)).alias("chunk")
    parts = df.select(*keys, chunk, F.struct(F.col(pos_col).alias("p"), text.alias("t")).alias("e"))
    return parts.groupBy(*keys, "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda x: x["t"]), sep).alias("text"))


def concat_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Whole documents from ordered pieces (keys..., piece, text) -> (keys..., text)."""
    return pieces.groupBy(*keys).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("piece", "text"))), lambda x: x["text"]), "").alias("text"))


# ------------------------------------------------------------------ bundles

def bundle_pieces(resources: DataFrame, chunk_size: int = DEFAULT_CHUNK, formats: tuple[str, ...] = ("json", "xml")) -> DataFrame:
    """Pieces of every group's JSON and XML Bundle, from one aggregation.

    ``resources`` holds ght_code, entry_pos, json and xml per resource.
    Returns ght_code, format ('json' or 'xml'), piece, n (entries in the
    piece) and text.  Only the texts of the wanted ``formats`` are built and moved.
    """
    chunk = F.floor(F.col("entry_pos") / F.lit(chunk_size)).alias("chunk")
    entries = {"json": F.concat(F.lit('{"resource":'), F.col("json"), F.lit("}")),
               "xml": F.concat(F.lit("<entry><resource>"), F.col("xml"), F.lit("</resource></entry>"))}
    entry = F.struct(F.col("entry_pos").alias("p"), *(entries[f].alias(f) for f in formats))
    chunks = (resources.select("ght_code", chunk, entry.alias("e"))
              .groupBy("ght_code", "chunk").agg(F.array_sort(F.collect_list("e")).alias("es"))
              .select("ght_code", "chunk", F.size("es").cast("long").alias("n"),
                      *(F.array_join(F.transform("es", lambda x: x[f]), "," if f == "json" else "").alias(f) for f in formats)))
    comma = F.when(F.col("chunk") > 0, F.lit(",")).otherwise(F.lit(""))
    body = chunks.select("ght_code", "chunk", "n", F.explode(F.array(*(
        F.struct(F.lit(f).alias("format"), (F.concat(comma, F.col(f)) if f == "json" else F.col(f)).alias("text"))
        for f in formats))).alias("b"))
    body = body.select("ght_code", "b.format", F.col("chunk").alias("piece"), "n", "b.text")

    counts = chunks.groupBy("ght_code").agg(F.sum("n").alias("entry_count"))
    return _frames(counts).filter(F.col("format").isin(*formats)).unionByName(body)


def _frames(counts: DataFrame) -> DataFrame:
    """Header and footer pieces of the documents of (ght_code, entry_count)."""
    header_json = F.regexp_replace(F.to_json(F.struct(
        F.lit("Bundle").alias("resourceType"), F.concat(F.lit("bundle-"), group_key("ght_code")).alias("id"),
        F.lit("document").alias("type"))), r"\}$", "")
    xml_head = F.concat(F.lit(XML_DECLARATION + f'<Bundle xmlns="{fhir.FHIR_NS}"><type value="document"/>'
                              "<!--Entry count = "), F.col("entry_count").cast("string"), F.lit("-->"))

    def piece(fmt, pos, text):
        return F.struct(F.lit(fmt).alias("format"), F.lit(pos).cast("long").alias("piece"), text.alias("text"))

    return counts.select("ght_code", F.explode(F.array(
        piece("json", HEADER_PIECE, F.concat(header_json, F.lit(',"entry":['))),
        piece("json", FOOTER_PIECE, F.lit("]}")),
        piece("xml", HEADER_PIECE, xml_head),
        piece("xml", FOOTER_PIECE, F.lit("</Bundle>")),
    )).alias("h")).select("ght_code", "h.format", "h.piece", F.lit(0).cast("long").alias("n"), "h.text")


def documents_from_pieces(pieces: DataFrame) -> DataFrame:
    """ght_code, bundle_id, entry_count, json, xml: one row per group."""
    rows = pieces.groupBy("ght_code").agg(
        F.sum(F.when(F.col("format") == "json", F.col("n"))).alias("entry_count"),
        F.array_sort(F.collect_list(F.struct("format", "piece", "text"))).alias("ps"))
    def doc_text(fmt):
        return F.array_join(F.transform(F.filter("ps", lambda x: x["format"] == fmt), lambda x: x["text"]), "")
    return rows.select("ght_code", F.concat(F.lit("bundle-"), group_key("ght_code")).alias("bundle_id"),
                       "entry_count", doc_text("json").alias("json"), doc_text("xml").alias("xml"))


def bundle_documents(resources: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """ght_code, bundle_id, entry_count, json, xml: one row per group."""
    return documents_from_pieces(bundle_pieces(resources, chunk_size))


def assemble_bundles(resources: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """ght_code, bundle_id, type, entry_ids, entry_kinds in document order."""
    chunk = F.floor(F.col("entry_pos") / F.lit(chunk_size))
    per_chunk = resources.groupBy("ght_code", chunk.alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("entry_pos", "id", "kind"))).alias("e"))
    return per_chunk.groupBy("ght_code").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "e"))), lambda x: x["e"])).alias("e")
    ).select("ght_code", F.concat(F.lit("bundle-"), group_key("ght_code")).alias("bundle_id"),
             F.lit("document").alias("type"),
             F.transform("e", lambda x: x["id"]).alias("entry_ids"),
             F.transform("e", lambda x: x["kind"]).alias("entry_kinds"))


# ------------------------------------------------------------------ code system

CODE_SYSTEM_ID = "APE"
CODE_SYSTEM_NAME = "Code APE"
DEFAULT_VERSION = "NAF rév. 2"
DEFAULT_DATE = "2008-01-01"


def leaf_codes(nomenclature: DataFrame) -> DataFrame:
    """Sub-class rows: code exactly 6 characters as stored (no trimming)."""
    return nomenclature.filter(F.length("code") == 6).select("row_no", "code", F.col("lib").alias("display"))


def code_system_header(version: str, date: str, publisher: str | None) -> Column:
    return F.struct(
        F.lit("CodeSystem").alias("resourceType"), F.lit(CODE_SYSTEM_ID).alias("id"),
        F.struct(F.lit("generated").alias("status"),
                 F.lit(f'<div xmlns="{fhir.XHTML_NS}">{fhir.CODE_SYSTEM_NARRATIVE}</div>').alias("div")).alias("text"),
        F.array(F.struct(F.lit("official").alias("use"), F.lit(fhir.SYSTEM_GROUP).alias("system"),
                         F.lit(0).alias("value"))).alias("identifier"),
        F.lit(version).alias("version"), F.lit(CODE_SYSTEM_NAME).alias("name"), F.lit("draft").alias("status"),
        F.lit(True).alias("experimental"), F.lit(date).alias("date"),
        F.lit(publisher).cast("string").alias("publisher"),
        F.lit(True).alias("caseSensitive"), F.lit("complete").alias("content"))


def code_system_pieces(nomenclature: DataFrame, version: str = DEFAULT_VERSION, date: str = DEFAULT_DATE,
                       publisher: str | None = None, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Pieces (format, piece, text) of the code system's JSON and XML documents."""
    leaves = with_ordinal(leaf_codes(nomenclature), "row_no", "pos").withColumn("k", F.lit(CODE_SYSTEM_ID))
    json_chunks = ordered_join(leaves, ["k"], "pos",
                               F.to_json(F.struct(F.col("code"), F.col("display"))), ",", chunk_size)
    xml_chunks = ordered_join(leaves, ["k"], "pos", F.concat(
        F.lit("<concept>"), value_element("code", F.col("code")), value_element("display", F.col("display")),
        F.lit("</concept>")), "", chunk_size)
    json_body = json_chunks.select(
        F.lit("json").alias("format"), F.col("chunk").alias("piece"),
        F.concat(F.when(F.col("chunk") > 0, F.lit(",")).otherwise(F.lit("")), F.col("text")).alias("text"))
    xml_body = xml_chunks.select(F.lit("xml").alias("format"), F.col("chunk").alias("piece"), "text")
    n = leaves.agg(F.count(F.lit(1)).alias("n"))
    header_json = F.regexp_replace(F.to_json(code_system_header(version, date, publisher)), r"\}$", "")
    heads = n.select(F.explode(F.array(
        F.struct(F.lit("json").alias("format"), F.lit(HEADER_PIECE).cast("long").alias("piece"),
                 F.concat(header_json, F.lit(',"concept":[')).alias("text")),
        F.struct(F.lit("json").alias("format"), F.lit(FOOTER_PIECE).cast("long").alias("piece"), F.lit("]}").alias("text")),
        F.struct(F.lit("xml").alias("format"), F.lit(HEADER_PIECE).cast("long").alias("piece"), F.concat(
            F.lit(XML_DECLARATION + f'<CodeSystem xmlns="{fhir.FHIR_NS}"><!--Concept count = '),
            F.col("n").cast("string"), F.lit("-->")).alias("text")),
        F.struct(F.lit("xml").alias("format"), F.lit(FOOTER_PIECE).cast("long").alias("piece"),
                 F.lit("</CodeSystem>").alias("text")),
    )).alias("h")).select("h.*")
    return heads.unionByName(json_body).unionByName(xml_body)


def code_system_documents(nomenclature: DataFrame, version: str = DEFAULT_VERSION, date: str = DEFAULT_DATE,
                          publisher: str | None = None) -> DataFrame:
    """One row: concept_count, json, xml."""
    docs = concat_pieces(code_system_pieces(nomenclature, version, date, publisher), ["format"])
    n = leaf_codes(nomenclature).groupBy(F.lit(CODE_SYSTEM_ID).alias("k")).agg(
        F.count(F.lit(1)).alias("concept_count"))
    wide = docs.groupBy(F.lit(CODE_SYSTEM_ID).alias("k")).agg(
        F.max(F.when(F.col("format") == "json", F.col("text"))).alias("json"),
        F.max(F.when(F.col("format") == "xml", F.col("text"))).alias("xml"))
    return n.join(wide, "k", "right").select(
        F.coalesce("concept_count", F.lit(0)).alias("concept_count"), "json", "xml")


def build_code_system(nomenclature: DataFrame, version: str = DEFAULT_VERSION,
                      date: str = DEFAULT_DATE) -> DataFrame:
    """The code system as one row with its concepts nested in sheet order.

    The nomenclature has a fixed size (about 1,100 rows), so one concept list
    per row is bounded.
    """
    leaves = leaf_codes(nomenclature)
    return leaves.agg(
        F.count(F.lit(1)).alias("concept_count"),
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", "code", "display"))),
                    lambda x: F.struct(x["code"].alias("code"), x["display"].alias("display"))).alias("concepts")
    ).select(F.lit(CODE_SYSTEM_ID).alias("id"), F.lit(CODE_SYSTEM_NAME).alias("name"), F.lit("draft").alias("status"),
             F.lit("complete").alias("content"), F.lit(version).alias("version"), F.lit(date).alias("date"),
             "concept_count", "concepts")


def piece_sizes(resources: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The pieces of :func:`bundle_pieces` with their UTF-8 size (``n_bytes``) in place of the text.

    Every resource is measured where it is serialised, so that only sizes move.
    """
    sized = resources.select(
        "ght_code", F.floor(F.col("entry_pos") / F.lit(chunk_size)).alias("chunk"),
        (F.octet_length("json") + len('{"resource":}')).alias("json"),
        (F.octet_length("xml") + len("<entry><resource></resource></entry>")).alias("xml"))
    chunks = sized.groupBy("ght_code", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("json").alias("json"), F.sum("xml").alias("xml"))
    # A comma stands before every entry but the document's first.
    commas = F.when(F.col("chunk") > 0, F.col("n")).otherwise(F.col("n") - 1)
    body = chunks.select("ght_code", F.col("chunk").alias("piece"), "n", F.explode(F.array(
        F.struct(F.lit("json").alias("format"), (F.col("json") + commas).alias("n_bytes")),
        F.struct(F.lit("xml").alias("format"), F.col("xml").alias("n_bytes")))).alias("b"))
    frames = _frames(chunks.groupBy("ght_code").agg(F.sum("n").alias("entry_count")))
    return (frames.withColumn("n_bytes", F.octet_length("text").cast("long")).drop("text")
            .unionByName(body.select("ght_code", "b.format", "piece", "n", "b.n_bytes")))


def bundle_size_report(pieces: DataFrame) -> DataFrame:
    """Per group document: entries, UTF-8 bytes of each format and number of chunks.

    The largest group decides the memory one task needs to hold a whole
    document, so this report is the input for sizing executors and the chunk
    size.  ``pieces`` comes from :func:`bundle_pieces` or :func:`piece_sizes`.
    """
    body = F.col("piece").between(0, FOOTER_PIECE - 1)
    size = F.col("n_bytes") if "n_bytes" in pieces.columns else F.octet_length("text")
    return pieces.groupBy("ght_code").agg(
        F.sum(F.when(F.col("format") == "json", F.col("n"))).alias("entry_count"),
        F.sum(F.when(F.col("format") == "json", size)).alias("json_bytes"),
        F.sum(F.when(F.col("format") == "xml", size)).alias("xml_bytes"),
        F.count_if(body & (F.col("format") == "json")).alias("n_chunks"))
