"""Detect credentials in text, using a random forest to filter out false positives.

A permissive regex extracts every long token and assigned value as a candidate. Most candidates are
checksums, identifiers, placeholders or ordinary words. A forest trained on labelled findings
classifies them by length, character class transitions, dictionary coverage, path and context words.

Only built-in DataFrame functions are used. The fitted trees are compiled to SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardhouse.llm.tables import bounded_sample, store
from wardhouse.sources.scratch import create_scratch_folder, scratch_scope

CONTEXT_CHARS = 40

_ASSIGNMENT_PATTERN = r"""[=:] ?["']?"""
# Java matches an enumerated character class with one table lookup, but tests ranges sequentially.
_TOKEN_CHAR_PATTERN = f"[{ascii_letters}{digits}_+/-]"
# A value ends at any delimiter that could start the next value in a URL or option list.
_ASSIGNED_VALUE_PATTERN = _ASSIGNMENT_PATTERN + r"""[^\s"'=:?&]{6,}+"""
_PADDING_PATTERN = f"""(?:=++(?!["']?{_TOKEN_CHAR_PATTERN}))?"""
_CANDIDATE_PATTERN = (
    f"(?:{_ASSIGNED_VALUE_PATTERN}|{_TOKEN_CHAR_PATTERN}{{16,}}+){_PADDING_PATTERN}"
)

# Keywords that indicate a credential, keywords that indicate a harmless value, and words commonly
# found in placeholders and identifiers.
_SECRET_WORDS = "auth|bearer|credential|key|login|pass|pwd|secret|token"
_HARMLESS_WORDS = (
    r"build|checksum|commit|digest|etag|hash|integrity|md5|revision|sha\d|[_\Wu]id\b"
)
_COMMON_WORDS = (
    "access api change client config default dummy example get here http insert key name password "
    "placeholder replace request sample secret service set test the token user value xxx your"
).split()
# Credentials tend to be real in config paths and fake in sample paths.
_CONFIG_PATH_PATTERN = (
    r"\.env|conf|credential|deploy|\.ini|prod|\.properties|settings|\.ya?ml"
)
_SAMPLE_PATH_PATTERN = r"docs?/|example|fixture|lock|\.md|mock|sample|spec|test"


@dataclass(frozen=True)
class SecretFilter:
    """A fitted model: the dictionary used to build features, and one SQL expression per tree."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate with `doc_id`, `path`, `start`, `before`, `value` and `after`.

    `start` is a zero-based character offset. `before` and `after` each hold up to `CONTEXT_CHARS`
    characters of context, including at most one other candidate. Label these rows manually to
    create training data for `fit_secret_filter`.
    """
    matches_df = documents.select(
        "doc_id",
        col(path_col).cast("string").alias("path"),
        xxhash64("text").alias("version"),
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0).alias("matches"),
        "text",
    ).withColumn(
        "gaps", when(array_size("matches") > 0, split("text", _CANDIDATE_PATTERN))
    )

    def build_finding(match: Column, index: Column) -> Column:
        gap = get("gaps", index)
        prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
        value = substring(match, F.length(prefix) + 1, F.length(match))
        before = concat_ws("", get("matches", index - 1), gap, prefix)
        after = concat_ws("", get("gaps", index + 1), get("matches", index + 1))
        return struct(
            index.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.right(before, lit(CONTEXT_CHARS)).alias("before"),
            value.alias("value"),
            F.left(after, lit(CONTEXT_CHARS)).alias("after"),
        )

    doc_keys = ["doc_id", "path", "version"]
    end_offset = F.sum("advance").over(Window.partitionBy(*doc_keys).orderBy("number"))
    return (
        matches_df.select(*doc_keys, inline_outer(transform("matches", build_finding)))
        .filter(col("number").isNotNull())
        .distinct()
        .withColumn("start", end_offset - F.length("value"))
        .select("doc_id", "path", "start", "before", "value", "after")
    )


def fit_secret_filter(
    findings: DataFrame,
    num_trees: int = 40,
    max_depth: int = 7,
    max_findings: int = 20_000,
    dictionary_words: int = 300,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on findings (path, before, value, after) labelled with `is_secret`.

    Uses a hash-based sample of at most `max_findings` rows. The dictionary combines built-in common
    words with the sample's `dictionary_words` most frequent context words. Rows with a null value
    or label are ignored, and other nulls are treated as empty strings. Unless both classes are
    present, training is skipped and the filter treats every candidate as a secret.
    """
    text_cols = ["path", "before", "value", "after"]
    with scratch_scope(findings.sparkSession):
        labelled = findings.select(
            *text_cols, col("is_secret").cast("double").alias("label")
        )
        sample = bounded_sample(
            labelled.dropna(subset=["value", "label"]), max_findings
        )
        if sample.select("label").distinct().count() < 2:
            return SecretFilter(tuple(_COMMON_WORDS), ("1D",))
        dictionary = sorted(
            {*_COMMON_WORDS, *_get_frequent_words(sample, dictionary_words)}
        )
        features = _build_features(dictionary)
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(assembler.transform(store(sample.withColumns(features).drop(*text_cols))))
        model_path = f"{create_scratch_folder(findings.sparkSession, 'forest')}/model"
        forest.save(model_path)
        node_rows = findings.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    tree_exprs = (
        _tree_to_sql(nodes, tree_id, 0, list(features)) for tree_id in range(num_trees)
    )
    return SecretFilter(tuple(dictionary), tuple(tree_exprs))


def score_findings(findings: DataFrame, model: SecretFilter) -> DataFrame:
    """Add the `probability` that each finding is a real credential, averaged over all trees."""
    # Sum with `aggregate` so codegen doesn't compile the whole forest into one oversized method.
    votes = aggregate(array(*map(expr, model.trees)), lit(0.0), lambda acc, x: acc + x)
    return (
        findings.select(struct("*").alias("row"), "path", "before", "value", "after")
        .withColumns(_build_features(model.dictionary))
        .select(
            col("row").withField("probability", votes / len(model.trees)).alias("row")
        )
        .select("row.*")
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate: doc_id, start, length, value_sha256, probability, is_secret.

    Raw values are omitted so the report does not leak them. Texts are scanned in full. Null or
    empty text has no candidates, a null path is treated as empty, and null ids are preserved.
    Findings from duplicate rows are deduplicated. Other columns are ignored, and empty input
    returns an empty result.
    """
    return score_findings(find_candidates(documents, path_col), model).select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        sha2("value", 256).alias("value_sha256"),
        "probability",
        (col("probability") >= threshold).alias("is_secret"),
    )


def _get_frequent_words(sample: DataFrame, limit: int) -> list[str]:
    context = lower(concat_ws(" ", "before", "after"))
    words = sample.select(explode(regexp_extract_all(context, lit("[a-z]{3,20}"), 0)))
    top_words = words.groupBy("col").count().orderBy(desc("count"), "col").limit(limit)
    return [word for word, _ in top_words.collect()]


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def has_match(text: Column, pattern: str) -> Column:
        return lower(text).rlike(pattern).cast("double")

    num_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    longest_first = sorted(dictionary, key=len, reverse=True)
    return {
        "length": length.cast("double"),
        "transitions": (num_runs - 1) / length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^a-zA-Z0-9]"),
        "dictionary_coverage": match_ratio("|".join(longest_first), lower(value)),
        "settings_path": has_match(path, _CONFIG_PATH_PATTERN),
        "sample_path": has_match(path, _SAMPLE_PATH_PATTERN),
        "assigned": has_match(before, f"{_ASSIGNMENT_PATTERN}$"),
        "secret_word_before": has_match(before, rf"({_SECRET_WORDS})\w*\W*$"),
        "harmless_word_before": has_match(before, rf"({_HARMLESS_WORDS})\w*\W*$"),
        "secret_word_near": has_match(concat_ws(" ", before, after), _SECRET_WORDS),
        "harmless_word_near": has_match(concat_ws(" ", before, after), _HARMLESS_WORDS),
    }


def _tree_to_sql(
    nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int, features: list[str]
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / (sum(node.impurityStats) or 1)!r}D"
    left, right = (
        _tree_to_sql(nodes, tree_id, child, features)
        for child in (node.leftChild, node.rightChild)
    )
    condition = f"{features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    return f"IF({condition}, {left}, {right})"
