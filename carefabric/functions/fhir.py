"""Field builders for the FHIR resources, as column expressions.

All values that a document must carry (code systems, URLs, fixed texts) are
gathered in :data:`FHIR_CONSTANTS` so a deployment can change them in one
place; the extension base URL is a job parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carefabric.functions.text import present, value_or_null, xml_escape_text
from carefabric.functions.xml import value_element

# Fixed values written into the documents.
XHTML_NS = "http://www.w3.org/1999/xhtml"
FHIR_NS = "http://hl7.org/fhir"
DEFAULT_EXTENSION_BASE = "https://example.org/fhir/StructureDefinition/"
SYSTEM_GROUP = "urn:fr-gouv-sante:ght"
SYSTEM_LEGAL_ENTITY = "urn:fr-gouv-sante-finess:ej"
SYSTEM_FACILITY = "urn:fr-gouv-sante-finess:eg"
SYSTEM_SIRET = "urn:fr-insee:SIRET"
PROVIDER_CODING = ("http://hl7.org/fhir/organization-type", "prov", "Healthcare Provider")

# Facility extensions in output order: code column, display column (or None),
# URL suffix and coding system.
EXTENSIONS = [
    ("codeape", None, "fr-insee-APE", "http://insee.fr/valuesets/APE"),
    ("categetab", "libcategetab", "fr-gouv-sante-finess-cat-etab",
     "http://finess.sante.gouv.fr/valuesets/CAT_ETAB"),
    ("categagretab", "libcategagretab", "fr-gouv-sante-finess-cat-agr-etab",
     "http://finess.sante.gouv.fr/valuesets/CAT_AGR_ETAB"),
    ("codemft", "libmft", "fr-gouv-sante-finess-MFT", "http://finess.sante.gouv.fr/valuesets/MFT"),
    ("codesph", "libsph", "fr-gouv-sante-finess-SPH", "http://finess.sante.gouv.fr/valuesets/SPH"),
]

# Narrative templates; {…} parts are filled from columns.
GROUP_NARRATIVE = ("GHT ", " - Région ", " - ", " établissements juridiques")
LEGAL_ENTITY_NARRATIVE = "Entité Juridique - finess "
FACILITY_NARRATIVE = "Entité Géographique - finess "
LAST_UPDATED_SUFFIX = "T00:00:00Z"
CODE_SYSTEM_NARRATIVE = "CODE APE"


def div(text: Column) -> Column:
    """XHTML narrative div around escaped text; null text gives null."""
    return F.concat(F.lit(f'<div xmlns="{XHTML_NS}">'), xml_escape_text(text), F.lit("</div>"))


def group_narrative_text(label: Column, region: Column, n_rows: Column) -> Column:
    a, b, c, d = GROUP_NARRATIVE
    return F.concat(F.lit(a), label, F.lit(b), region, F.lit(c), n_rows.cast("string"), F.lit(d))


def legal_entity_narrative_text(raw_finess: Column) -> Column:
    return F.concat(F.lit(LEGAL_ENTITY_NARRATIVE), raw_finess)


def facility_narrative_text(entity_raw_finess: Column) -> Column:
    # The facility narrative quotes its legal entity's number, not its own.
    return F.concat(F.lit(FACILITY_NARRATIVE), entity_raw_finess)


def last_updated(datemaj: Column) -> Column:
    """Instant text of a facility's last update; the date is not parsed."""
    return F.when(present(datemaj), F.concat(datemaj, F.lit(LAST_UPDATED_SUFFIX)))


def address_line(numvoie: Column, typvoie: Column, compvoie: Column, voie: Column) -> Column:
    """Street line: present parts of number, type, complement and name, in that order."""
    line = F.concat_ws(" ", *(value_or_null(c) for c in (numvoie, typvoie, compvoie, voie)))
    return F.when(line != "", line)


_POSTAL = r"^([0-9]+)\s"


def postal_code(line: Column) -> Column:
    """Digits that open the postal line when one white-space character follows them."""
    first = F.regexp_extract(line, r"^([^\r\n]*)", 1)
    return F.when(first.rlike(_POSTAL), F.regexp_extract(first, _POSTAL, 1))


def city(line: Column) -> Column:
    """Rest of the first line after the postal code and one white-space character."""
    first = F.regexp_extract(line, r"^([^\r\n]*)", 1)
    return F.when(first.rlike(_POSTAL), F.regexp_extract(first, r"^[0-9]+\s(.*)$", 1))


def coded_extensions(base: str) -> Column:
    """Zero to five codings, in fixed order, each only when its code is present."""
    items = []
    for code_col, display_col, suffix, system in EXTENSIONS:
        code = F.col(code_col)
        display = F.col(display_col) if display_col else F.lit(None).cast("string")
        items.append(F.when(present(code), F.struct(
            F.lit(base + suffix).alias("url"), F.lit(system).alias("system"),
            code.alias("code"), display.alias("display"))))
    return F.array_compact(F.array(*items))


def extension_elements(base: str) -> Column:
    """The same codings as :func:`coded_extensions`, shaped as FHIR extensions (url, valueCoding)."""
    items = []
    for code_col, display_col, suffix, system in EXTENSIONS:
        code = F.col(code_col)
        display = F.col(display_col) if display_col else F.lit(None).cast("string")
        items.append(F.when(present(code), F.struct(
            F.lit(base + suffix).alias("url"),
            F.struct(F.lit(system).alias("system"), code.alias("code"), display.alias("display")).alias("valueCoding"))))
    return F.array_compact(F.array(*items))


def extensions_xml(base: str) -> Column:
    """The facility's extensions as XML elements, in fixed order."""
    parts = []
    for code_col, display_col, suffix, system in EXTENSIONS:
        code = F.col(code_col)
        coding = F.concat(value_element("system", F.lit(system)), value_element("code", code),
                          value_element("display", F.col(display_col)) if display_col else F.lit(""))
        parts.append(F.when(present(code), F.concat(
            F.lit(f'<extension url="{base + suffix}"><valueCoding>'), coding,
            F.lit("</valueCoding></extension>"))).otherwise(F.lit("")))
    return F.concat(*parts)


def facility_identifiers(nofinesset: Column, dateouv: Column, siret: Column) -> Column:
    """Registry number with opening date, then the SIRET when present."""
    eg = F.struct(F.lit("official").alias("use"), F.lit(SYSTEM_FACILITY).alias("system"),
                  nofinesset.alias("value"), dateouv.alias("period_start"))
    sir = F.when(present(siret), F.struct(
        F.lit("official").alias("use"), F.lit(SYSTEM_SIRET).alias("system"),
        siret.alias("value"), F.lit(None).cast("string").alias("period_start")))
    return F.array_compact(F.array(eg, sir))


def reference(parent_id: Column) -> Column:
    return F.concat(F.lit("Organization/"), parent_id)
