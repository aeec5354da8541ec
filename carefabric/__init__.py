"""carefabric: health-facility registries to linked HL7 FHIR documents, on Spark.

The library reads a roster of territorial hospital groups, the national
facility registry (stock file and later deliveries), an activity nomenclature
and open-data catalogue responses as DataFrames.  It joins them into a
hierarchy of groups, legal entities, facilities and locations, reprojects
Lambert-93 coordinates to degrees and publishes ordered FHIR Bundles and a
CodeSystem as JSON and XML documents, with distributed validation.

Every operator is a DataFrame -> DataFrame function; all groups are computed
in one plan, and a single group is a filter over it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
