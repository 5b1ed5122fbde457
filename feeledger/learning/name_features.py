"""Column expressions for similarity features between an input name and a master name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
)

# Old and variant kanji that are common in names, each followed by its standard form.
_MODERN_FORMS = dict(
    "亞亜 會会 國国 壽寿 實実 嶋島 廣広 德徳 惠恵 榮栄 "
    "櫻桜 渕淵 澤沢 濱浜 瀧滝 眞真 邊辺 醫医 髙高 齋斎".split()
)

# Non-distinctive parts of a name: honorifics, corporate prefixes and facility types.
_HONORIFIC_PATTERN = r"(先生|様|殿|さん)\z"
_CORPORATE_PREFIX_PATTERN = r"\A.{0,6}法人.{0,8}?会"
_FACILITY_TYPE_PATTERN = "(総合|記念)?病院|医院|診療所|クリニック|医療センター"

_BASE_FEATURES = (
    "any",
    "same_text",
    "contained",
    "same_stem",
    "stem_contained",
    "stem_reordered",
    "one_edit",
    "two_edits",
    "same_length",
    "shared_characters",
)

# Payee and facility names have different typo patterns, so each entity gets its own weights.
FEATURE_COLUMNS = tuple(
    f"{entity}_{feature}"
    for entity in ("payee", "facility")
    for feature in _BASE_FEATURES
)


def folded(name: Column | str) -> Column:
    """Normalise a name by removing whitespace and mapping variant kanji to standard forms."""
    compact = regexp_replace(name, r"(?U)\s+", "")
    return translate(compact, "".join(_MODERN_FORMS), "".join(_MODERN_FORMS.values()))


def stem(name: Column | str) -> Column:
    """Return the distinctive part of a name, or null if it has none (e.g. 'general hospital')."""
    noise_pattern = (
        f"{_HONORIFIC_PATTERN}|{_CORPORATE_PREFIX_PATTERN}|{_FACILITY_TYPE_PATTERN}"
    )
    return nullif(regexp_replace(folded(name), noise_pattern, ""), lit(""))


def sort_characters(text: Column | str) -> Column:
    """Return the sorted code points, so that swapped family and given names compare equal."""
    return sort_array(regexp_extract_all(text, lit("(?s)."), 0))


def add_name_features(pairs: DataFrame) -> DataFrame:
    """Add non-null ``FEATURE_COLUMNS`` based on ``entity``, ``typed_name`` and ``master_name``."""
    query, master = col("_typed"), col("_master")
    name_forms = {
        side: struct(
            folded(name).alias("text"),
            stem(name).alias("stem"),
            sort_characters(stem(name)).alias("characters"),
        )
        for side, name in (("_typed", "typed_name"), ("_master", "master_name"))
    }
    # Edit distance is capped at 2 to keep long free-text values cheap; -1 means above the cap.
    edit_distance = col("_edits")
    feature_exprs = {
        "any": lit(True),
        "same_text": query.text == master.text,
        "contained": master.text.contains(query.text) & query.stem.isNotNull(),
        "same_stem": edit_distance == 0,
        "stem_contained": master.stem.contains(query.stem)
        | query.stem.contains(master.stem),
        "stem_reordered": (edit_distance != 0)
        & (query.characters == master.characters),
        "one_edit": edit_distance == 1,
        "two_edits": edit_distance == 2,
        "same_length": length(query.text) == length(master.text),
        "shared_characters": try_divide(
            size(array_intersect(query.characters, master.characters)),
            array_size(array_union(query.characters, master.characters)),
        ),
    }
    compared = (
        pairs.withColumns(name_forms)
        .withColumn("_edits", levenshtein(query.stem, master.stem, threshold=2))
        .withColumn(
            "_traits",
            struct(*(feature_exprs[f].cast("double").alias(f) for f in _BASE_FEATURES)),
        )
    )
    features = []
    for feature in FEATURE_COLUMNS:
        entity, base_feature = feature.split("_", 1)
        value = when(col("entity") == entity, col("_traits")[base_feature])
        features.append(coalesce(value, lit(0.0)).alias(feature))
    return compared.select(*pairs.columns, *features)
