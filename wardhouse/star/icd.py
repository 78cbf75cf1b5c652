"""Map diagnosis codes to ICD-10 for reports that group by category and chapter.

The feed mixes ICD-10 with other vocabularies and provides no mapping between them. A code is never
inferred from its description, which may be a passing mention, a negation or family history.
`mapped_by` records the source of each row's ICD code, using the first rule that applies:

- `crosswalk`: the code has an exact match in the crosswalk.
- `code`: the code is already ICD-10, ignoring case, spaces or a missing dot.
- `crosswalk_respelled`: it matches ignoring outer spaces, case, leading zeros or a trailing ".0".
- `unmapped`: no rule applies. The ICD columns are null, and a clinical coder must review it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    col,
    concat,
    conv,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lpad,
    max_by,
    regexp_replace,
    rtrim,
    sequence,
    struct,
    substring,
    trim,
    upper,
    when,
    zeroifnull,
)

from wardhouse.operators.frames import alias_columns, create_small_df

CROSSWALK_SCHEMA = "source_code string, icd_code string, priority int"
CHAPTERS_SCHEMA = "chapter string, first_category string, last_category string"

# SNOMED CT to ICD-10 mappings for the chronic conditions that registries track.
DEFAULT_CROSSWALK = {
    "46635009": "E10",
    "44054006": "E11",
    "38341003": "I10",
    "59621000": "I10",
    "84114007": "I50",
    "195967001": "J45",
    "709044004": "N18",
    "714628002": "R73.0",
}

# ICD-10 chapters as (short title, first category, last category).
DEFAULT_CHAPTERS = (
    ("Infectious and parasitic diseases", "A00", "B99"),
    ("Neoplasms", "C00", "D49"),
    ("Blood and immune system", "D50", "D89"),
    ("Endocrine, nutritional and metabolic diseases", "E00", "E90"),
    ("Mental and behavioural disorders", "F00", "F99"),
    ("Nervous system", "G00", "G99"),
    ("Eye and adnexa", "H00", "H59"),
    ("Ear and mastoid process", "H60", "H95"),
    ("Circulatory system", "I00", "I99"),
    ("Respiratory system", "J00", "J99"),
    ("Digestive system", "K00", "K95"),
    ("Skin and subcutaneous tissue", "L00", "L99"),
    ("Musculoskeletal system and connective tissue", "M00", "M99"),
    ("Genitourinary system", "N00", "N99"),
    ("Pregnancy, childbirth and the puerperium", "O00", "O99"),
    ("Perinatal conditions", "P00", "P96"),
    ("Congenital malformations", "Q00", "Q99"),
    ("Symptoms, signs and abnormal findings", "R00", "R99"),
    ("Injury and poisoning", "S00", "T98"),
    ("External causes", "V00", "Y99"),
    ("Factors influencing health status", "Z00", "Z99"),
    ("Codes for special purposes", "U00", "U99"),
)

_ICD_PATTERN = r"^\s*([A-Za-z]\d[0-9A-Za-z])\.?([0-9A-Za-z]{0,4})\s*\z"


def with_icd_codes(
    codes: DataFrame,
    crosswalk: DataFrame | None = None,
    chapters: DataFrame | None = None,
) -> DataFrame:
    """Add `icd_code`, `icd_category`, `icd_chapter`, `mapped_by` and `targets` to each `code`.

    No rows are dropped or duplicated. `targets` counts a code's well-formed targets. The one with
    the lowest priority value is selected (nulls last), with ties broken by the lowest ICD code.
    Where chapters overlap, the innermost applies: latest start, then earliest end. A category
    outside every range has a null chapter.
    """
    spark = codes.sparkSession
    if crosswalk is None:
        defaults = ((*pair, 1) for pair in DEFAULT_CROSSWALK.items())
        crosswalk = create_small_df(spark, defaults, CROSSWALK_SCHEMA)
    if chapters is None:
        chapters = create_small_df(spark, DEFAULT_CHAPTERS, CHAPTERS_SCHEMA)

    direct = struct(
        *alias_columns(
            icd_code=_format_icd_code("code"), mapped_by=lit("code"), targets=lit(1)
        )
    )
    mapping = coalesce(
        "crosswalk", when(direct.icd_code.isNotNull(), direct), "crosswalk_respelled"
    )
    exact_lookup = _select_preferred_targets(
        crosswalk, col("source_code").alias("code"), "crosswalk"
    )
    normalized_lookup = _select_preferred_targets(
        crosswalk, _normalize_code("source_code").alias("plain"), "crosswalk_respelled"
    )
    return (
        codes.withColumn("plain", _normalize_code("code"))
        .join(exact_lookup, "code", "left")
        .join(normalized_lookup, "plain", "left")
        .withColumn("found", mapping)
        .withColumn("icd_category", substring("found.icd_code", 1, 3))
        .join(_explode_chapter_ranges(chapters), "icd_category", "left")
        .select(
            *codes.columns,
            "found.icd_code",
            "icd_category",
            "icd_chapter",
            coalesce("found.mapped_by", lit("unmapped")).alias("mapped_by"),
            zeroifnull("found.targets").alias("targets"),
        )
    )


def _select_preferred_targets(
    crosswalk: DataFrame, join_key: Column, method: str
) -> DataFrame:
    """Return each join key's preferred target and target count in a struct named by `method`."""
    preferred = F.min(struct(col("priority").isNull(), "priority", "icd_code"))[
        "icd_code"
    ]
    fields = alias_columns(
        icd_code=preferred, mapped_by=lit(method), targets=count_distinct("icd_code")
    )
    valid_targets = crosswalk.withColumn(
        "icd_code", _format_icd_code("icd_code")
    ).dropna(subset="icd_code")
    return valid_targets.groupBy(join_key).agg(struct(*fields).alias(method))


def _explode_chapter_ranges(chapters: DataFrame) -> DataFrame:
    """Expand ranges to one row per category (at most 9,360), so chapter lookup is an equi-join."""
    first = col("first_category")
    last = col("last_category")
    letters = (
        least(greatest(F.ascii(bound), lit(65)), lit(90)) for bound in (first, last)
    )
    # A digit followed by a digit or letter is a number below 360 in base 36.
    category = concat(char("letter"), lpad(conv("number", 10, 36), 2, "0"))
    return (
        chapters.withColumn("letter", explode(sequence(*letters)))
        .withColumn("number", explode(sequence(lit(0), lit(359))))
        .withColumn("icd_category", category)
        .filter(col("icd_category").between(first, last))
        .groupBy("icd_category", first)
        .agg(F.min(struct(last, "chapter"))["chapter"].alias("chapter"))
        .groupBy("icd_category")
        .agg(max_by("chapter", first).alias("icd_chapter"))
    )


def _format_icd_code(column: str) -> Column:
    formatted = rtrim(upper(regexp_replace(column, _ICD_PATTERN, "$1.$2")), lit("."))
    return when(col(column).rlike(_ICD_PATTERN), formatted)


def _normalize_code(column: str) -> Column:
    """Normalize spreadsheet variations: outer spaces, case, leading zeros and a trailing ".0"."""
    return regexp_replace(upper(trim(column)), r"^0*(\d+)(?:\.0)?\z", "$1")
