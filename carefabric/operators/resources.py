"""The resource table: groups, legal entities, facilities and locations.

All groups are computed in one plan.  Each resource row carries its group
code, kind, id, parent id, its position in the group's document
(``entry_pos``) and the FHIR resource as a struct.  Document order is
depth-first: the group, then each legal entity in roster order followed by
its facilities in registry order, each facility followed by its location.

Positions come from running sums, never from a window over a whole group or
legal entity: a legal entity's block is 1 + its facilities + their
locations, so its position is 1 + the blocks of earlier entities in the
group, and a facility's position is its entity's position + 1 + the earlier
facilities and locations of that entity (see :mod:`ordering`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carefabric.functions import fhir
from carefabric.functions.geo import to_position
from carefabric.functions.text import group_key, present, strip_ws, value_or_null
from carefabric.functions.xml import number_element, value_element, wrap
from carefabric.operators.ordering import DEFAULT_BLOCK, exclusive_running_sums
from carefabric.operators.registry import first_geolocations
from carefabric.operators.roster import entity_rows, group_display_name, group_summary, with_row_ordinal
from carefabric.session import materialize

CODING = "struct<system:string,code:string,display:string>"
_FIELD_DDL = {
    "resourceType": "string", "id": "string", "meta": "struct<lastUpdated:string>",
    "text": "struct<status:string,div:string>",
    "extension": f"array<struct<url:string,valueCoding:{CODING}>>",
    "identifier": "array<struct<use:string,system:string,value:string,period:struct<start:string>>>",
    "type": f"array<struct<coding:array<{CODING}>>>", "name": "string",
    "address": "array<struct<use:string,line:array<string>,city:string,postalCode:string,state:string>>",
    "partOf": "struct<reference:string>", "position": "struct<longitude:double,latitude:double>",
    "managingOrganization": "struct<reference:string>",
}

FACILITY_COLUMNS = ["nofinesset", "nofinessej", "rs", "numvoie", "typvoie", "voie", "compvoie",
                    "ligneacheminement", "categetab", "libcategetab", "categagretab", "libcategagretab",
                    "siret", "codeape", "codemft", "libmft", "codesph", "libsph", "dateouv", "datemaj"]


def make_resource(**fields) -> F.Column:
    """A resource struct of the one shared type; absent fields are null."""
    cols = []
    for name, ddl in _FIELD_DDL.items():
        c = fields.get(name)
        cols.append((c if c is not None else F.lit(None)).cast(ddl).alias(name))
    return F.struct(*cols)


def _text(div_col):
    return F.when(div_col.isNotNull(), F.struct(F.lit("generated").alias("status"), div_col.alias("div")))


def _identifier(system, value, start=None):
    start = start if start is not None else F.lit(None).cast("string")
    return F.struct(F.lit("official").alias("use"), F.lit(system).alias("system"), value.alias("value"),
                    F.when(start.isNotNull(), F.struct(start.alias("start"))).alias("period"))


def _address(use=None, line=None, city=None, postal_code=None, state=None):
    def v(c, ddl="string"):
        return (c if c is not None else F.lit(None)).cast(ddl)
    return F.struct(v(use).alias("use"), v(line, "array<string>").alias("line"), v(city).alias("city"),
                    v(postal_code).alias("postalCode"), v(state).alias("state"))


def _provider_type():
    system, code, display = fhir.PROVIDER_CODING
    return F.array(F.struct(F.array(F.struct(F.lit(system).alias("system"), F.lit(code).alias("code"),
                                             F.lit(display).alias("display"))).alias("coding")))


@dataclass
class Layout:
    """Flat, positioned rows of each resource kind, before serialisation."""
    roster_ord: DataFrame
    groups: DataFrame
    entities: DataFrame
    facilities: DataFrame


def build_layout(roster: DataFrame, facilities: DataFrame, geo: DataFrame,
                 roster_ord: DataFrame | None = None, codes: DataFrame | None = None,
                 store: bool = False, place: bool = True) -> Layout:
    """Join roster, registry and geolocations and place every resource in its document.

    With ``codes`` (a DataFrame with a ``ght_code`` column), only those groups
    are built: row ordinals still come from the whole roster, but entities,
    their facilities and the facilities' geolocations are cut down to the
    requested groups before any placement work.

    Placement reads the registry twice.  The first pass counts facilities and
    locations per legal entity and block of lines; these counts and the placed
    entities are stored, so later branches start from them.  The second pass
    numbers facilities inside their block and meets the entities on the same
    key, so full facility rows are not shuffled again.  Without ``place``,
    ``entry_pos`` is null and nothing is counted or stored.

    With ``store``, the placed facilities are written once as well, for tables
    that derive several kinds of resources from them.
    """
    ro = roster_ord if roster_ord is not None else with_row_ordinal(roster)
    if codes is not None:
        wanted = codes.select("ght_code").distinct()
        ro = ro.join(wanted, "ght_code", "left_semi")
        roster = roster.join(wanted, "ght_code", "left_semi")
        held = entity_rows(ro).select(F.col("finess").alias("nofinessej")).distinct()
        facilities = facilities.join(held, "nofinessej", "left_semi")
        geo = geo.join(facilities.select("nofinesset").distinct(), "nofinesset", "left_semi")

    located = (facilities.filter(F.col("nofinessej").isNotNull()).select("line_no", *FACILITY_COLUMNS)
               .join(first_geolocations(geo), "nofinesset", "left")
               .withColumn("geo_matches", F.coalesce("geo_matches", F.lit(0)))
               .withColumn("has_loc", F.col("geo_matches") > 0))
    entities = entity_rows(ro).select("row_no", "row_ord", "ght_code", "finess", "etablissement", strip_ws("finess").alias("F"))
    entities = entities.withColumn("id", F.concat(F.col("F"), F.lit("-"), F.col("row_ord").cast("string")))
    if place:
        entities, pairs = _placed(entities, located)
    else:
        entities = entities.withColumn("entry_pos", F.lit(None).cast("long"))
        pairs = entities.withColumnRenamed("id", "entity_id").join(located, F.col("finess") == F.col("nofinessej"))
    if store:
        pairs = materialize(pairs, "layout-pairs")
    return Layout(ro, group_summary(roster), entities, pairs)


def _placed(entities: DataFrame, located: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entities, and their facilities, with entry_pos and the locations placed before them."""
    located = located.withColumn("line_block", F.floor(F.col("line_no") / F.lit(DEFAULT_BLOCK)))
    is_loc = F.col("has_loc").cast("long")
    blocks = materialize(located.groupBy("nofinessej", "line_block").agg(
        F.count(F.lit(1)).alias("n_fac"), F.sum(is_loc).alias("n_loc")), "layout-blocks")
    sizes = blocks.groupBy("nofinessej").agg(F.sum("n_fac").alias("n_fac"), F.sum("n_loc").alias("n_loc"))
    n_fac, n_loc = F.coalesce("n_fac", F.lit(0)), F.coalesce("n_loc", F.lit(0))
    sized = entities.join(sizes, F.col("finess") == F.col("nofinessej"), "left")
    entities = materialize(
        exclusive_running_sums(sized, ["ght_code"], "row_no", {"before": 1 + n_fac + n_loc, "locs_before": n_loc})
        .select(*entities.columns, (F.col("before") + 1).alias("entry_pos"), "locs_before"), "layout-entities")

    earlier_blocks = Window.partitionBy("nofinessej").orderBy("line_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("nofinessej", "line_block", *(F.coalesce(F.sum(n).over(earlier_blocks), F.lit(0)).alias(f"{n}_start")
                                                         for n in ("n_fac", "n_loc")))
    starts = entities.select(
        "row_no", "row_ord", "ght_code", "finess", "F", F.col("id").alias("entity_id"), F.col("entry_pos").alias("entity_pos"),
        F.col("locs_before").alias("entity_locs")).join(starts, F.col("finess") == F.col("nofinessej"))
    in_block = Window.partitionBy("nofinessej", "line_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    numbered = located.select("*", F.count(F.lit(1)).over(in_block).alias("fac_in_block"),
                              F.coalesce(F.sum(is_loc).over(in_block), F.lit(0)).alias("loc_in_block"))
    loc_before = F.col("n_loc_start") + F.col("loc_in_block")
    pairs = starts.join(numbered, ["nofinessej", "line_block"]).withColumns({
        "entry_pos": F.col("entity_pos") + 1 + F.col("n_fac_start") + F.col("fac_in_block") + loc_before,
        "locs_before": F.col("entity_locs") + loc_before})
    return entities, pairs.drop("line_block", "entity_pos", "entity_locs", "n_fac_start", "n_loc_start", "fac_in_block", "loc_in_block")


# ------------------------------------------------------------------ flat resources

def group_organizations(layout: Layout) -> DataFrame:
    g = layout.groups
    label, region = F.col("ght_libelle"), F.col("region")
    text = fhir.group_narrative_text(label, region, F.col("n_rows"))
    return g.select(
        "ght_code", group_key("ght_code").alias("id"),
        group_display_name(label).alias("name"), fhir.div(text).alias("div"),
        group_key("ght_code").alias("identifier_value"), region.alias("state"))


def legal_entity_organizations(layout: Layout) -> DataFrame:
    e = layout.entities
    return e.select(
        "row_no", "ght_code", "id", F.col("etablissement").alias("name"),
        fhir.div(fhir.legal_entity_narrative_text(F.col("finess"))).alias("div"),
        F.col("F").alias("identifier_value"),
        fhir.reference(group_key("ght_code")).alias("part_of"))


def facility_fields(pairs: DataFrame, extension_base: str = fhir.DEFAULT_EXTENSION_BASE,
                    keep_codes: bool = False) -> DataFrame:
    """Every facility field of the documents, flat, one row per roster/facility pair."""
    line = F.col("ligneacheminement")
    codes = [c for ext in fhir.EXTENSIONS for c in ext[:2] if c] if keep_codes else []
    return pairs.select(*codes,
        "row_no", "line_no", "ght_code", "entry_pos", "finess", "nofinesset", "has_loc", "geo_matches",
        "geo_line_no", "coordxet", "coordyet", "sourcecoordet",
        F.concat(F.col("F"), F.lit("-"), F.col("nofinesset")).alias("id"),
        F.col("rs").alias("name"),
        fhir.last_updated(F.col("datemaj")).alias("last_updated"),
        F.col("nofinesset").alias("eg_value"),
        F.col("dateouv").alias("period_start"),
        value_or_null("siret").alias("siret"),
        fhir.coded_extensions(extension_base).alias("extensions"),
        fhir.address_line(F.col("numvoie"), F.col("typvoie"), F.col("compvoie"), F.col("voie")).alias("address_line"),
        fhir.postal_code(line).alias("postal_code"), fhir.city(line).alias("city"),
        fhir.div(fhir.facility_narrative_text(F.col("finess"))).alias("div"),
        F.col("entity_id").alias("parent_id"),
        fhir.reference(F.col("entity_id")).alias("part_of"))


def location_fields(fac: DataFrame) -> DataFrame:
    lon, lat, rep = to_position(F.col("coordxet"), F.col("coordyet"), F.col("sourcecoordet"))
    return fac.filter(F.col("has_loc")).select(
        "row_no", "line_no", "ght_code", (F.col("entry_pos") + 1).alias("entry_pos"),
        F.concat(F.col("id"), F.lit("-loc")).alias("id"),
        lon.alias("longitude"), lat.alias("latitude"), rep.alias("reprojected"),
        F.col("id").alias("parent_id"), fhir.reference(F.col("id")).alias("managing_organization"))


def outline(layout: Layout) -> DataFrame:
    """ght_code, kind, id, parent_id and entry_pos of every resource, without its content.

    A facility and its location come from one row, so the registry is read once.
    """
    groups = layout.groups.select(
        "ght_code", F.lit("group").alias("kind"), group_key("ght_code").alias("id"),
        F.lit(None).cast("string").alias("parent_id"), F.lit(0).cast("long").alias("entry_pos"))
    entities = layout.entities.select(
        "ght_code", F.lit("legal_entity").alias("kind"), "id", group_key("ght_code").alias("parent_id"), "entry_pos")
    facility = F.concat(F.col("F"), F.lit("-"), F.col("nofinesset"))

    def row(kind: str, id_col, parent, pos):
        return F.struct(F.lit(kind).alias("kind"), id_col.alias("id"), parent.alias("parent_id"), pos.alias("entry_pos"))

    both = F.array(row("facility", facility, F.col("entity_id"), F.col("entry_pos")),
                   F.when(F.col("has_loc"), row("location", F.concat(facility, F.lit("-loc")), facility, F.col("entry_pos") + 1)))
    held = layout.facilities.select("ght_code", F.explode(both).alias("r")).filter(F.col("r").isNotNull()).select("ght_code", "r.*")
    return groups.unionByName(entities).unionByName(held)


# ------------------------------------------------------------------ resource table

def _identifier_xml(system: str, value, start=None):
    period = wrap("period", value_element("start", start)) if start is not None else F.lit("")
    return wrap("identifier", F.concat(value_element("use", F.lit("official")), value_element("system", F.lit(system)),
                                       value_element("value", value), period))


_PROVIDER_XML = ("<type><coding>" + "".join(f'<{k} value="{v}"/>' for k, v in zip(
    ("system", "code", "display"), fhir.PROVIDER_CODING)) + "</coding></type>")


def _text_xml(div_col):
    return F.when(div_col.isNotNull(), F.concat(F.lit('<text><status value="generated"/>'), div_col,
                                                F.lit("</text>"))).otherwise(F.lit(""))


def _element(name: str, children) -> F.Column:
    return F.concat(F.lit(f"<{name}>"), *children, F.lit(f"</{name}>"))


def resource_table(layout: Layout, extension_base: str = fhir.DEFAULT_EXTENSION_BASE) -> DataFrame:
    """Union of all resources.

    Columns: ght_code, kind, id, parent_id, entry_pos, row_no, line_no, the
    FHIR ``resource`` struct (its JSON form) and ``xml``, the resource as an
    XML element in schema order.  Every field is built from flat columns with
    native expressions (no per-element lambdas), so the projections stay in
    generated code.
    """
    nul_long = F.lit(None).cast("long")
    g = group_organizations(layout)
    groups = g.select(
        "ght_code", F.lit("group").alias("kind"), "id", F.lit(None).cast("string").alias("parent_id"),
        F.lit(0).cast("long").alias("entry_pos"), nul_long.alias("row_no"), nul_long.alias("line_no"),
        make_resource(
            resourceType=F.lit("Organization"), id=F.col("id"), text=_text(F.col("div")),
            identifier=F.array(_identifier(fhir.SYSTEM_GROUP, F.col("identifier_value"))),
            name=F.col("name"),
            address=F.when(F.col("state").isNotNull(), F.array(_address(state=F.col("state")))),
        ).alias("resource"),
        _element("Organization", [
            value_element("id", F.col("id")), _text_xml(F.col("div")),
            _identifier_xml(fhir.SYSTEM_GROUP, F.col("identifier_value")), value_element("name", F.col("name")),
            wrap("address", value_element("state", F.col("state")))]).alias("xml"))

    e = layout.entities
    e = e.select("*", fhir.div(fhir.legal_entity_narrative_text(F.col("finess"))).alias("div"),
                 fhir.reference(group_key("ght_code")).alias("part_of"))
    entities = e.select(
        "ght_code", F.lit("legal_entity").alias("kind"), "id", group_key("ght_code").alias("parent_id"),
        "entry_pos", "row_no", nul_long.alias("line_no"),
        make_resource(
            resourceType=F.lit("Organization"), id=F.col("id"), text=_text(F.col("div")),
            identifier=F.array(_identifier(fhir.SYSTEM_LEGAL_ENTITY, F.col("F"))),
            type=_provider_type(), name=F.col("etablissement"),
            partOf=F.struct(F.col("part_of").alias("reference")),
        ).alias("resource"),
        _element("Organization", [
            value_element("id", F.col("id")), _text_xml(F.col("div")),
            _identifier_xml(fhir.SYSTEM_LEGAL_ENTITY, F.col("F")), F.lit(_PROVIDER_XML),
            value_element("name", F.col("etablissement")),
            wrap("partOf", value_element("reference", F.col("part_of")))]).alias("xml"))

    fac = facility_fields(layout.facilities, extension_base, keep_codes=True)
    has_addr = (F.col("address_line").isNotNull() | F.col("city").isNotNull()
                | F.col("postal_code").isNotNull())
    siret_id = F.when(F.col("siret").isNotNull(), _identifier(fhir.SYSTEM_SIRET, F.col("siret")))
    facilities = fac.select(
        "ght_code", F.lit("facility").alias("kind"), "id", "parent_id", "entry_pos", "row_no", "line_no",
        make_resource(
            resourceType=F.lit("Organization"), id=F.col("id"),
            meta=F.when(F.col("last_updated").isNotNull(), F.struct(F.col("last_updated").alias("lastUpdated"))),
            text=_text(F.col("div")),
            extension=fhir.extension_elements(extension_base),
            identifier=F.array_compact(F.array(
                _identifier(fhir.SYSTEM_FACILITY, F.col("eg_value"), F.col("period_start")), siret_id)),
            type=_provider_type(), name=F.col("name"),
            address=F.when(has_addr, F.array(_address(
                use=F.lit("work"),
                line=F.when(F.col("address_line").isNotNull(), F.array("address_line")),
                city=F.col("city"), postal_code=F.col("postal_code")))),
            partOf=F.struct(F.col("part_of").alias("reference")),
        ).alias("resource"),
        _element("Organization", [
            value_element("id", F.col("id")),
            wrap("meta", value_element("lastUpdated", F.col("last_updated"))),
            _text_xml(F.col("div")),
            fhir.extensions_xml(extension_base),
            _identifier_xml(fhir.SYSTEM_FACILITY, F.col("eg_value"), F.col("period_start")),
            F.when(F.col("siret").isNotNull(), _identifier_xml(fhir.SYSTEM_SIRET, F.col("siret"))).otherwise(F.lit("")),
            F.lit(_PROVIDER_XML), value_element("name", F.col("name")),
            F.when(has_addr, wrap("address", F.concat(
                value_element("use", F.lit("work")), value_element("line", F.col("address_line")),
                value_element("city", F.col("city")), value_element("postalCode", F.col("postal_code")))))
            .otherwise(F.lit("")),
            wrap("partOf", value_element("reference", F.col("part_of")))]).alias("xml"))

    loc = location_fields(fac)
    has_pos = F.col("longitude").isNotNull()
    locations = loc.select(
        "ght_code", F.lit("location").alias("kind"), "id", "parent_id", "entry_pos", "row_no", "line_no",
        make_resource(
            resourceType=F.lit("Location"), id=F.col("id"),
            position=F.when(has_pos, F.struct(
                F.col("longitude").alias("longitude"), F.col("latitude").alias("latitude"))),
            managingOrganization=F.struct(F.col("managing_organization").alias("reference")),
        ).alias("resource"),
        _element("Location", [
            value_element("id", F.col("id")),
            wrap("position", F.concat(number_element("longitude", F.col("longitude")),
                                      number_element("latitude", F.col("latitude")))),
            wrap("managingOrganization", value_element("reference", F.col("managing_organization")))]).alias("xml"))
    return groups.unionByName(entities).unionByName(facilities).unionByName(locations)


def with_xml(resources: DataFrame, namespace: str | None = None) -> DataFrame:
    """Resource XML; with ``namespace``, each element declares it (standalone elements)."""
    if namespace is None:
        return resources
    return resources.withColumn("xml", F.regexp_replace("xml", r"^<(\w+)>", f'<$1 xmlns="{namespace}">'))


def with_json(resources: DataFrame) -> DataFrame:
    return resources.withColumn("json", F.to_json("resource"))
