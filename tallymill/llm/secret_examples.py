"""Labelled training data to bootstrap the secret scanner until reviewed findings are available.

All values are synthetic, generated from hashes in the formats of credentials and common false
positives. Add your own reviewed findings to these and refit the model.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.secret_scan import DICTIONARY, REDACTION_MARKER

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_CREDENTIAL_NAMES = "password passwd DB_PASSWORD pwd secret client_secret token TOKEN api_key apiKey ACCESS_KEY".split()
_HARMLESS_NAMES = "commit checksum digest hash sha256 md5 uuid etag revision id request_id public_key".split()
_PATHS = [
    "",
    "web",
    "forum",
    "news",
    "src/app.py",
    "lib/client.js",
    "docs/guide.md",
    "config/app.yaml",
    ".env",
]
_EXAMPLE_PATHS = [
    "tests/test_login.py",
    "examples/demo.js",
    "fixtures/users.json",
    "yarn.lock",
]
_ONSETS = ["", *"b ch d g h l m n r s sch st t th".split()]
_RHYMES = "a e ei en er ion o ung".split()
_SYLLABLES = [onset + rhyme for onset in _ONSETS for rhyme in _RHYMES]


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``value, before, after, path, is_secret`` rows, deterministically for a given seed."""
    rng = _RandomSqlBuilder(seed)
    prose = rng.joined(_SYLLABLES + [" "] * 60 + [", ", ". ", "!! "] * 4, 12, 20)
    word = rng.one_of(DICTIONARY)
    plain_context = f"concat({prose}, ' ')"
    assignment_op = rng.one_of(["=", ": ", " = ", '="', ' = "', '": "'])
    credential_context = (
        f"concat({plain_context}, {rng.one_of(_CREDENTIAL_NAMES)}, {assignment_op})"
    )
    harmless_context = f"concat({plain_context}, {rng.one_of(_HARMLESS_NAMES)}, {rng.either(assignment_op, _raw_sql_literal(' '))})"
    mixed_context = rng.either(plain_context, credential_context)
    url_context = f"concat({plain_context}, 'postgres://', {word}, ':')"

    hex_token = rng.any_case(rng.joined(_HEX, 16, 64))
    random_token = rng.either(
        hex_token, rng.joined(_ALPHANUMERIC, 16, 48), rng.joined(_BASE64, 24, 88)
    )
    uuid = (
        f"concat_ws('-', {', '.join(rng.joined(_HEX, n, n) for n in (8, 4, 4, 4, 12))})"
    )
    key_id = rng.either(
        *[
            rng.joined(string.ascii_uppercase + digits, 16, 16)
            for digits in ("", string.digits)
        ]
    )
    issuer_prefix = rng.one_of(
        ["ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza", "eyJ"]
    )
    human_password = f"concat(initcap({rng.joined(_SYLLABLES, 2, 4)}), {rng.joined(string.digits * 3 + '!#@', 2, 5)})"
    password = rng.either(
        human_password,
        rng.joined(_ALPHANUMERIC + "!#*", 8, 20),
        rng.any_case(rng.joined(_HEX, 8, 24)),
    )
    long_word = rng.any_case(
        rng.joined(_SYLLABLES + ["nd", "nt", "st", "th"] * 10, 6, 9)
    )
    delimited_words = rng.any_case(
        rng.joined(DICTIONARY, 2, 5, rng.one_of(["_", "-", "/", ".", ""]))
    )
    identifier = rng.either(
        delimited_words,
        delimited_words,
        rng.joined([word.title() for word in DICTIONARY], 2, 5),
    )
    # Concatenate "$" and "{" in SQL, or Spark would apply its own variable substitution.
    reference_format = rng.either(
        rng.one_of(["<%s>", "{{%s}}", "$%s", "%s()", "os.%s[", REDACTION_MARKER]),
        "'$' || '{%s}'",
    )
    reference = f"format_string({reference_format}, {identifier})"
    masked_token = f"concat({rng.either(issuer_prefix, _raw_sql_literal(''))}, repeat({rng.one_of('xX*0')}, {rng.number(8, 40)}))"

    secrets = [
        (
            random_token,
            rng.either(
                credential_context,
                credential_context,
                _raw_sql_literal("Authorization: Bearer "),
            ),
        ),
        (rng.either(hex_token, hex_token, uuid), credential_context),
        (password, credential_context),
        (
            f"concat({password}, {rng.one_of(['', '.', '!!', '***', ')'])})",
            rng.either(credential_context, url_context),
        ),
        (f"concat({rng.one_of(['AKIA', 'ASIA'])}, {key_id})", mixed_context),
        (
            f"concat({issuer_prefix}, {rng.joined(_ALPHANUMERIC, 20, 120)})",
            rng.either(mixed_context, harmless_context),
        ),
        (
            f"concat('-----BEGIN PRIVATE KEY-----', {rng.joined(_BASE64, 64, 400)})",
            plain_context,
        ),
    ]
    false_positives = [
        (rng.either(random_token, uuid), harmless_context),
        (rng.either(hex_token, uuid, rng.joined(string.digits, 16, 20)), plain_context),
        (long_word, plain_context),
        (rng.either(long_word, rng.joined(_SYLLABLES, 2, 4), word), mixed_context),
        (identifier, mixed_context),
        (reference, rng.either(credential_context, url_context)),
        (masked_token, mixed_context),
    ]
    path = rng.one_of(_PATHS)
    finding_specs = [
        *[(value, before, path, "true") for value, before in secrets],
        *[
            (value, before, rng.one_of(_PATHS + _EXAMPLE_PATHS), "false")
            for value, before in false_positives
        ],
        # In tests and examples, a human-chosen password is dummy data, but a generated key is still a leak.
        (human_password, credential_context, rng.one_of(_EXAMPLE_PATHS), "false"),
        (
            f"concat({rng.either(issuer_prefix, _raw_sql_literal(''))}, {random_token})",
            credential_context,
            rng.one_of(_EXAMPLE_PATHS),
            "true",
        ),
    ]
    struct_template = "struct({} AS value, {} AS before, {} AS path, {} AS is_secret)"
    finding = rng.either(*itertools.starmap(struct_template.format, finding_specs))
    after = f"concat({rng.one_of([' ', '" ', '. '])}, reverse({prose}))"
    return spark.range(n_findings).selectExpr(
        f"inline(array({finding}))", f"{after} AS after"
    )


class _RandomSqlBuilder:
    """Builds pseudo-random SQL expressions, each a deterministic function of the row's ``id``."""

    def __init__(self, seed: int) -> None:
        self._salts = itertools.count(seed << 20)

    def number(self, low: int, high: int, index: str = "0") -> str:
        return f"int({low} + pmod(xxhash64(id, {next(self._salts)}, {index}), {high - low + 1}))"

    def one_of(self, choices: Sequence[str], index: str = "0") -> str:
        return f"split({_raw_sql_literal('~'.join(choices))}, '~')[{self.number(0, len(choices) - 1, index)}]"

    def either(self, *expressions: str) -> str:
        branches = " ".join(
            f"WHEN {index} THEN {expression}"
            for index, expression in enumerate(expressions)
        )
        return f"CASE {self.number(0, len(expressions) - 1)} {branches} END"

    def joined(
        self,
        choices: Sequence[str],
        min_count: int,
        max_count: int,
        separator: str = "''",
    ) -> str:
        indices = f"sequence(1, {self.number(min_count, max_count)})"
        return f"array_join(transform({indices}, i -> {self.one_of(choices, 'i')}), {separator})"

    def any_case(self, expression: str) -> str:
        return f"transform(array({expression}), text -> {self.either('text', 'text', 'upper(text)')})[0]"


def _raw_sql_literal(text: str) -> str:
    return f"r'{text}'"
