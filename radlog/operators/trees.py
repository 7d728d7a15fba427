"""Study trees: JSON documents describing studies and their series.

A tree file holds ``{"StudyList": [...]}`` with DICOM-JSON style tags
(``{"vr": ..., "Value": [...]}``).  Documents are parsed on the executors with
``from_json`` against a declared schema; only the fields the reports use are
materialised, instance lists are kept as raw JSON text and only counted.

``value(T)`` is the first element of tag ``T``'s ``Value`` array as text,
NULL when the tag, its Value or the element is missing or Value is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = "struct<Value: array<string>>"
_SERIES = (f"struct<SeriesInstanceUID: {_TAG}, SeriesNumber: {_TAG}, SeriesDescription: {_TAG}, "
           f"InstitutionName: {_TAG}, InstanceList: array<string>>")
_STUDY = (f"struct<StudyInstanceUID: {_TAG}, AccessionNumber: {_TAG}, StudyDescription: {_TAG}, "
          f"ProcedureCodeSequence: struct<Value: array<struct<`00080100`: {_TAG}>>>, "
          f"SeriesList: array<{_SERIES}>>")
TREE_SCHEMA = f"StudyList array<{_STUDY}>, _corrupt_record string"

# No single quotes, no NaN or Infinity literals.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTIONS = _STRICT | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def value(tag: Column) -> Column:
    """First element of a tag's Value array, or NULL."""
    return F.get(tag["Value"], 0)


def parse_trees(trees: DataFrame) -> DataFrame:
    """Add ``tree`` (parsed document), ``bad_json`` and ``has_study_list`` columns."""
    # Within brackets, text after the document makes the whole invalid or moves the mark behind it.
    # Members are kept as text, so a repeated name is no fault; the last of them counts.
    whole = F.from_json(F.concat(F.lit("["), F.col("doc"), F.lit(', "end"]')), "array<string>", _STRICT)
    is_document = (F.size(whole) == 2) & (F.get(whole, 1) == "end")
    studies = F.from_json("doc", "StudyList array<string>", _STRICT)["StudyList"]
    return (trees.withColumn("tree", F.from_json("doc", TREE_SCHEMA, _JSON_OPTIONS))
                 .withColumn("bad_json", ~F.coalesce(is_document, F.lit(False)))
                 .withColumn("has_study_list", studies.isNotNull() & F.ltrim("doc").startswith("{")))


def tree_rejects(trees: DataFrame) -> DataFrame:
    """Files that are not usable study lists: ``bad_json`` or ``no_study_list``."""
    p = parse_trees(trees)
    reason = (F.when(F.col("bad_json"), F.lit("bad_json"))
               .when(~F.col("has_study_list"), F.lit("no_study_list")))
    return p.select("file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def valid_trees(trees: DataFrame) -> DataFrame:
    """Parsed documents that are usable study lists."""
    return parse_trees(trees).filter(~F.col("bad_json") & F.col("has_study_list"))


def study_entries(trees: DataFrame) -> DataFrame:
    """One row per StudyList element of valid documents, with its 1-based ``entry_no``."""
    v = valid_trees(trees)
    return v.select("file_name", F.posexplode(F.col("tree.StudyList")).alias("_pos", "study"))\
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("entry_no"), "study")


def _cpt(study: Column) -> Column:
    return value(F.get(study["ProcedureCodeSequence"]["Value"], 0)["00080100"])


def study_rows(entries: DataFrame) -> DataFrame:
    """Study rows from :func:`study_entries` output."""
    s = F.col("study")
    return entries.select(
        "file_name", "entry_no",
        value(s["StudyInstanceUID"]).alias("study_uid"),
        _cpt(s).alias("cpt"),
        value(s["StudyDescription"]).alias("study_description"),
        value(F.get(s["SeriesList"], 0)["InstitutionName"]).alias("institution"),
    )


def series_rows(entries: DataFrame) -> DataFrame:
    """Series rows from :func:`study_entries` output."""
    e = entries.select(
        "file_name", "entry_no", value(F.col("study.StudyInstanceUID")).alias("study_uid"),
        F.posexplode(F.col("study.SeriesList")).alias("_pos", "series"))
    sr = F.col("series")
    return e.select(
        "file_name", "entry_no", (F.col("_pos") + 1).cast("int").alias("series_pos"), "study_uid",
        value(sr["SeriesInstanceUID"]).alias("series_uid"),
        value(sr["SeriesDescription"]).alias("series_description"),
        value(sr["InstitutionName"]).alias("institution"),
        F.coalesce(F.size(sr["InstanceList"]), F.lit(0)).cast("bigint").alias("instance_count"),
    )


def tree_studies(trees: DataFrame) -> DataFrame:
    """One row per study entry: UID, procedure code, description, first series' institution."""
    return study_rows(study_entries(trees))


def tree_series(trees: DataFrame) -> DataFrame:
    """One row per series entry: description, institution and listed instance count."""
    return series_rows(study_entries(trees))


def _stem(file_name: Column) -> Column:
    """File name without its final ``.json`` (UIDs contain dots)."""
    return F.when(file_name.endswith(".json"), F.expr("substr(file_name, 1, length(file_name) - 5)"))


def study_series(trees: DataFrame) -> DataFrame:
    """From files named ``<study_uid>.json``: the series UIDs listed by the last matching entry."""
    study = F.col("study")
    entries = (study_entries(trees).withColumn("study_uid", _stem(F.col("file_name")))
               .filter(value(study["StudyInstanceUID"]) == F.col("study_uid")))
    uids = F.transform(F.coalesce(study["SeriesList"], F.array()), lambda s: value(s["SeriesInstanceUID"]))
    return (entries.select("study_uid", "entry_no", uids.alias("uids"))
            .groupBy("study_uid").agg(F.max_by("uids", "entry_no").alias("series_uids")))


def numbered_series(trees: DataFrame) -> DataFrame:
    """``study_uid, series_number, series_uid, series_description`` from files named ``<study_uid>.json``.

    As for the study's facts, its last matching entry counts; of series with
    the same number the last one.
    """
    study = F.col("study")
    listed = (study_entries(trees).withColumn("study_uid", _stem(F.col("file_name")))
              .filter(value(study["StudyInstanceUID"]) == F.col("study_uid"))
              .groupBy("study_uid").agg(F.max_by(F.coalesce(study["SeriesList"], F.array()), "entry_no").alias("series"))
              .select("study_uid", F.posexplode("series").alias("pos", "s")))
    return (listed.select("study_uid", value(F.col("s.SeriesNumber")).alias("series_number"), "pos",
                          F.struct(value(F.col("s.SeriesInstanceUID")).alias("series_uid"),
                                   value(F.col("s.SeriesDescription")).alias("series_description")).alias("s"))
            .groupBy("study_uid", "series_number").agg(F.max_by("s", "pos").alias("s"))
            .select("study_uid", "series_number", "s.series_uid", "s.series_description"))


def tree_study_facts(trees: DataFrame) -> DataFrame:
    """From files named ``<study_uid>.json``: the matching study's code, accession,
    last series' institution and listed instance total; the last matching entry wins."""
    e = study_entries(trees).withColumn("u", _stem(F.col("file_name")))
    s = F.col("study")
    series = s["SeriesList"]
    facts = e.filter(value(s["StudyInstanceUID"]) == F.col("u")).select(
        F.col("u").alias("study_uid"), "entry_no",
        F.struct(
            _cpt(s).alias("cpt"),
            value(s["AccessionNumber"]).alias("accession"),
            value(F.try_element_at(series, F.lit(-1))["InstitutionName"]).alias("institution"),
            F.aggregate(F.coalesce(series, F.array()), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(F.size(x["InstanceList"]), F.lit(0))).alias("ninstances"),
        ).alias("f"))
    return (facts.groupBy("study_uid").agg(F.max_by("f", "entry_no").alias("f"))
            .select("study_uid", "f.cpt", "f.accession", "f.institution", "f.ninstances"))


def trees_for_accessions(trees: DataFrame, accessions: DataFrame) -> DataFrame:
    """Tree files named ``<accession>.json`` for the given accessions (column ``accession``)."""
    names = accessions.filter(F.col("accession").isNotNull()).select(
        "accession", F.concat("accession", F.lit(".json")).alias("file_name")).distinct()
    return trees.select("file_name").join(names, "file_name")
