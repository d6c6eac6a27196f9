"""Credential detection and redaction, with a random forest to filter out false positives.

A high-recall regex extracts candidates: private-key blocks, passwords in URLs, values assigned to
credential-like names, and any long unbroken token. A forest trained on labelled findings then scores
each candidate by its length, character transitions, dictionary coverage, path and surrounding words.

Scanning uses only built-in SQL functions. The fitted trees are compiled into one nested ``if``
expression, so each document is scanned, scored and redacted within its own row, with no shuffle and
no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import quote_identifier
from tallymill.llm.columns import exact_column, with_struct_fields

REDACTION_MARKER = "[SECRET]"

# Words that are common in placeholders, identifiers and everyday English but rare in random credentials.
DICTIONARY = tuple("""
    abstract access account address api application auth before between bucket build cache change class client
    code com config connection content context control create current data default delete demo document dummy
    element enter env error event example factory fake field file form function get group handler header here
    hidden home http image index info input insert instance inter item key lib line list load local main manager
    ment message method model module name nation none null number object option org output package page pass path
    place holder private process project provider public read redacted replace request required resource response
    result sample secret server service session set source src state store string system table test text the thing
    time tion todo token type unknown update user util value version with word work write your
    """.split())

_CREDENTIAL_WORDS = (
    "password|passwd|pwd|passphrase|secret|token|key|credential|auth|bearer"
)
_HARMLESS_WORDS = r"commit|checksum|digest|hash|sha\d|md5|uuid|guid|etag|revision|integrity|public|example|\bid\b|_id\b"
_QUOTES = r"\x22\x27"
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[\w.%-]{0,40}:)[^\s@/]{3,200}+(?=@)"
_ASSIGNED_VALUE_PATTERN = rf"[^\s,;{_QUOTES}]{{6,}}+"
_LONG_TOKEN_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}={0,2}"
# The text between a credential's name and its value. It is consumed because a lookbehind cannot span
# unbounded whitespace. A long name is itself a candidate and has already consumed its "=".
# Cheap lookarounds come first to short-circuit the expensive ones at almost every position.
_ASSIGNMENT_PREFIX_PATTERN = (
    rf"(?:(?<![ \t])(?=[ \t]*+[:=])(?<=(?i:{_CREDENTIAL_WORDS})[{_QUOTES}]?)[ \t]*+[:=]"
    rf"|(?<==)(?<=(?i:{_CREDENTIAL_WORDS})=))[ \t]*+[{_QUOTES}]?"
)
# A candidate follows either an assignment prefix (capture group 1) or a non-alphanumeric character.
_CANDIDATE_SQL = (
    rf"r'({_ASSIGNMENT_PREFIX_PATTERN})(?:{_PRIVATE_KEY_PATTERN}|{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN})"
    rf"|(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_PATTERN}|{_URL_PASSWORD_PATTERN}|{_LONG_TOKEN_PATTERN})'"
)
# Prefixes of publicly documented credential formats.
_ISSUER_PREFIXES = (
    "AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|sk-|eyJ|-----BEGIN"
)
_CONTEXT_CHARACTERS = 40
_STEPS_PER_SUM = 256


@dataclass(frozen=True)
class SecretForest:
    """A fitted forest compiled to SQL over a ``features`` array, and the dictionary used to compute the features."""

    sql: str
    dictionary: tuple[str, ...]

    def score(self) -> str:
        """Return SQL for the probability of a secret, given ``value``, ``before``, ``after`` and ``path``."""
        return _with_bindings(
            self.sql,
            features=f"array({', '.join(_build_feature_exprs(self.dictionary).values())})",
        )


def fit_forest(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 24,
    max_depth: int = 8,
    max_findings: int = 50_000,
) -> SecretForest:
    """Fit a forest on reviewed findings: ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

    At most ``max_findings`` distinct findings are used, sampled by hash. Findings without a value or a
    label are ignored, and other nulls are treated as empty strings. With no findings, the forest
    classifies every candidate as a secret.
    """
    feature_exprs = _build_feature_exprs(dictionary)
    examples = (
        findings.where("value != '' AND is_secret IS NOT NULL")
        .selectExpr(
            "value",
            f"coalesce({_context_before_sql('before')}, '') AS before",
            f"coalesce({_context_after_sql('after')}, '') AS after",
            "coalesce(path, '') AS path",
            "double(is_secret) AS label",
        )
        .distinct()
        .orderBy(F.expr("xxhash64(value, before, after, path, label)"))
        .limit(max_findings)
        .selectExpr(
            "label", *[f"{sql} AS {name}" for name, sql in feature_exprs.items()]
        )
    )
    training_df = (
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
        .transform(examples)
        .persist()
    )
    try:
        if not training_df.count():
            return SecretForest("1D", tuple(dictionary))
        # With 0/1 labels, variance gives the same splits as Gini impurity, and each leaf predicts a probability.
        regressor = RandomForestRegressor(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
        )
        tree_exprs = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in regressor.fit(training_df).trees
        ]
    finally:
        training_df.unpersist()
    return SecretForest(f"({' + '.join(tree_exprs)}) / {n_trees}", tuple(dictionary))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    text: str = "text",
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan for secrets, adding ``n_candidates, findings, redacted`` to each document.

    ``findings`` holds the candidates that score at least ``min_score``, each with its zero-based, half-open
    character offsets and its score, but never its value. ``redacted`` is the text with each finding
    replaced by ``REDACTION_MARKER``. ``path`` names a column holding the document's source path. Null text
    has no candidates and stays null, a null path is treated as empty, and duplicate rows are preserved.
    """
    # Offsets are prefix sums of lengths. Precomputing per-block sums keeps the cost well below quadratic.
    block_index = f"int(i div {_STEPS_PER_SUM})"
    end_offset = f"{_array_sum_sql(f'slice(block_sums, 1, {block_index})')} + " + _array_sum_sql(
        f"slice(steps, {block_index} * {_STEPS_PER_SUM} + 1, i % {_STEPS_PER_SUM} + 1)"
    )
    finding = _with_bindings(
        "struct(stop - length(candidates[i]) AS start, stop AS end, scores[i] AS score)",
        stop=end_offset,
    )
    is_secret = f"scores[i] >= {min_score}"
    replacement = f"CASE WHEN i = size(candidates) THEN '' WHEN {is_secret} THEN '{REDACTION_MARKER}' ELSE candidates[i] END"
    result = f"""struct(
        bigint(size(candidates)) AS n_candidates,
        transform(filter(transform(scores, (score, i) -> i), i -> {is_secret}), i -> {finding}) AS findings,
        if(size(candidates) = 0, whole, array_join(transform(gaps, (gap, i) -> concat(gap, {replacement})), '')) AS redacted
    )"""
    # A long key name is itself a candidate, so the context must extend across neighbouring candidates.
    # Build it from their truncated heads and tails: slicing the full text would rescan it once per candidate.
    preceding_tails = f"slice(tails, greatest(i - {_CONTEXT_CHARACTERS}, 0) + 1, least(i, {_CONTEXT_CHARACTERS}))"
    following_heads = f"slice(heads, i + 2, {_CONTEXT_CHARACTERS})"
    score = _with_bindings(
        forest.score(),
        before=_context_before_sql(
            f"concat(array_join({preceding_tails}, ''), gaps[i])"
        ),
        after=_context_after_sql(
            f"concat(gaps[i + 1], array_join({following_heads}, ''))"
        ),
    )
    block_sum = _array_sum_sql(
        f"slice(steps, b * {_STEPS_PER_SUM} + 1, {_STEPS_PER_SUM})"
    )
    scan_sql = _with_bindings(
        result,
        given=f"struct(string({quote_identifier(text)}) AS text, string({quote_identifier(path) if path else 'NULL'}) AS path)",
        whole="given.text",
        path="coalesce(given.path, '')",
        matches=f"regexp_extract_all(coalesce(whole, ''), {_CANDIDATE_SQL}, 0)",
        leads=f"if(size(matches) = 0, array(), regexp_extract_all(whole, {_CANDIDATE_SQL}, 1))",
        unmatched=f"if(size(matches) = 0, array(), split(whole, {_CANDIDATE_SQL}))",
        candidates="zip_with(matches, leads, (found, lead) -> substring(found, length(lead) + 1))",
        gaps="zip_with(unmatched, leads, (gap, lead) -> concat_ws('', gap, lead))",
        tails=f"transform(candidates, (value, i) -> {_context_before_sql('concat(gaps[i], value)')})",
        heads=f"transform(candidates, (value, i) -> {_context_after_sql('concat(value, gaps[i + 1])')})",
        scores=f"transform(candidates, (value, i) -> {score})",
        steps="transform(candidates, (value, i) -> length(gaps[i]) + length(value))",
        block_sums=f"transform(sequence(0, int(size(steps) div {_STEPS_PER_SUM})), b -> {block_sum})",
    )
    return with_struct_fields(docs, F.expr(scan_sql))


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Return all documents with their original columns and with secrets redacted from the text column."""
    path_col = exact_column(path) if path else F.lit(None)
    scan_input = docs.select(
        F.struct("*").alias("document"),
        exact_column(text).alias("text"),
        path_col.alias("path"),
    )
    redacted_doc = F.col("document").withField(
        quote_identifier(text), F.col("redacted")
    )
    return (
        scan_secrets(scan_input, forest, path="path")
        .select(redacted_doc.alias("document"))
        .select("document.*")
    )


def _build_feature_exprs(dictionary: Sequence[str]) -> dict[str, str]:
    dictionary_pattern = "|".join(
        re.escape(word.lower()).replace("'", r"\x27")
        for word in sorted(dictionary, key=len)[::-1]
    )

    def match_rate(pattern: str) -> str:
        return f"regexp_count(value, r'{pattern}') / length(value)"

    def has_match(column: str, pattern: str) -> str:
        return f"double({column} RLIKE r'{pattern}')"

    return {
        "length": "double(length(value))",
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[_./-]"),
        "letter_digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])"),
        "vowel_transitions": match_rate(
            "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"
        ),
        "repeat_transitions": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": f"1 - length(regexp_replace(value, r'(?i){dictionary_pattern}', '')) / length(value)",
        "issuer_prefix": has_match("value", f"^(?:{_ISSUER_PREFIXES})"),
        "is_reference": has_match("value", r"^[$<{\[%]|\(|\[$"),
        "credential_before": has_match(
            "before", rf"(?i)(?:{_CREDENTIAL_WORDS})\W{{1,5}}\z|://[^\s/]*:\z"
        ),
        "assigned": has_match("before", rf"[:=] ?[{_QUOTES}]?\z"),
        "harmless_before": has_match(
            "before", rf"(?i)(?:{_HARMLESS_WORDS})\S{{0,6}}\W{{0,5}}\z"
        ),
        "harmless_after": has_match(
            "after", r"(?i)^\W{0,6}(?:example|dummy|fake|placeholder)"
        ),
        "example_path": has_match(
            "path", r"(?i)test|example|sample|fixture|\.lock$|\.sum$"
        ),
        "settings_path": has_match(
            "path", r"(?i)\.env|config|settings|secret|\.ya?ml$|\.pem$"
        ),
    }


def _context_before_sql(text: str) -> str:
    """Return SQL for the trailing context of ``text``.

    Runs of spaces and tabs collapse to one space, so alignment padding cannot push a name out of the context.
    """
    return (
        rf"right(regexp_replace({text}, r'[ \t]{{2,}}|\t', ' '), {_CONTEXT_CHARACTERS})"
    )


def _context_after_sql(text: str) -> str:
    return f"left({text}, {_CONTEXT_CHARACTERS})"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a tree's ``toDebugString`` to SQL.

    A node is either "Predict: p", or "If (feature f <= t)", a subtree, "Else (...)" and another subtree.
    """
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return f"{tokens[1]}D"
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{tokens[2]}] <= {tokens[4]}D, {left_sql}, {right_sql})"


def _with_bindings(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL let-bindings, each evaluated once, in order, and visible to later bindings and the body."""
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0, (total, term) -> total + term)"
