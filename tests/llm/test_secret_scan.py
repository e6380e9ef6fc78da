import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from barloom.llm.trigrams import build_index, search_index, build_trigram_query
from barloom.workspace import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    sort_rows,
)

# All credentials in this file are fake test data.
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "api_key",
        "APIKEY",
        "token",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
    ),
    *(
        "short",
        "abcdefgh",
        "AKIA",
        "ABCDEFGH1234",
        "0123456789abcdef",
        "deadbeef" * 4,
        "ghp_" + "x1" * 18,
    ),
    *(
        "xoxb-0000000000-test",
        "https://me:hunter2@example.org",
        "Authorization: Bearer " + "t" * 20,
    ),
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
    " eyJ00000000.eyJ11111111.22222222",
]
REFERENCE_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", "[0-9a-f]+", 0, 32),
    *FORMAT_RULES,
]
ROWS = [
    (n - 100, "".join(random.Random(n).choices(FRAGMENTS, k=n % 40)))
    for n in range(500)
] + EDGE_CASE_ROWS
ROWS += [
    (None, "token=abcdefgh"),
    (5000, "é password=abcdefgh " * 5000),
    (5001, "x" * 1021 + "AKIAABCDEFGH1234"),
]


def reference_scan(text, rules=REFERENCE_RULES, whole_matches=False):
    return sorted(
        (
            match.start(0 if whole_matches else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def collect_spans(findings):
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans]) for row in findings.collect()
    )


def matches_query(query, text):
    part_matches = (
        part in text if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(part_matches) if query.operator == "&" else any(part_matches)


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("AKIA[A-Z0-9]+", "(aki & kia)"),
        ("ab[cd]e", "((abc & bce) | (abd & bde))"),
        ("(?:abc)+x*def", "(abc & def)"),
        ("abc|x", None),
        ("(abc)*", None),
        ("[^a]bc", None),
        ("[0-9a-f]{32,}", None),
        (r"\p{Alpha}abc", None),
    ],
)
def test_builds_trigram_query_from_regex(pattern, expected):
    query = build_trigram_query(pattern)
    assert (query and query.render(str)) == expected


@pytest.mark.parametrize(
    "pattern",
    [RULES[0].pattern, "(ab|cde){2}f?g", "a(bc){1,9}d[EF]{2}", r"\bab(?=c)c?.xyz|uvw"],
)
@given(data=st.data())
@settings(deadline=None, max_examples=40)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower(),
    )


def test_index_returns_only_documents_with_all_trigrams(spark):
    index = build_index(
        make_documents(
            spark,
            [(1, "xAKIAx"), (2, "aki"), (3, "kia aki"), (64, "kia"), (130, "akia")],
        )
    )
    assert sort_rows(search_index(index, [build_trigram_query("AKIA[0-9]+")])) == [
        (0, [0b1010]),
        (2, [0b100]),
    ]


@pytest.mark.parametrize("is_saved", [False, True])
def test_spans_match_full_scan(spark, is_saved):
    documents = make_documents(spark, ROWS)
    findings = find_secrets(
        documents,
        index=materialize(build_index(documents), "index") if is_saved else None,
    )
    expected = [(doc_id, reference_scan(text)) for doc_id, text in ROWS]
    assert {span[3] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert collect_spans(findings) == sort_rows(expected)
    assert "Python" not in findings._jdf.queryExecution().executedPlan().toString()


def test_rules_without_required_trigrams_fall_back_to_full_scan(spark):
    findings = find_secrets(
        make_documents(spark, [(1, "a 12 b 345")]), [SecretRule("digits", "[0-9]+")]
    )
    assert collect_spans(findings) == [(1, [(2, 0, 4, "digits"), (7, 0, 10, "digits")])]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    def reference_redact(text):
        parts, cursor = [], 0
        for start, _, end, _ in reference_scan(text):
            parts.append(f"{text[cursor:start]}[REDACTED]" if start >= cursor else "")
            cursor = max(cursor, end)
        return text and "".join(parts) + text[cursor:]

    rows = [
        *ROWS,
        (
            6000,
            f"{generate_text(1, 900)} token='{'deadbeef' * 5}' {generate_text(2, 900)}",
        ),
    ]
    expected = [
        (doc_id, reference_redact(text), *COLLIDING_COLUMNS) for doc_id, text in rows
    ]
    assert sort_rows(redact_secrets(make_documents(spark, rows))) == sort_rows(expected)


def test_redacts_entire_private_keys_but_not_prose_mentions(spark):
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    line = "/not+a0real/key+" * 4
    plain = f"{begin}\n{line}\n{line}\nshort/tail==\n{end}"
    encrypted = plain.replace(
        "\n", "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF00FF\n\n", 1
    )
    armoured = plain.replace("\n", "\nVersion: Example 1.0\n\n", 1).replace(
        "==\n", "\n=c0de\n"
    )
    keys = [
        plain,
        encrypted,
        encrypted.replace("\n", "\r\n"),
        encrypted.replace("\n", " "),
        json.dumps(encrypted)[1:-1],
        json.dumps(json.dumps(plain)[1:-1].replace("/", "\\/"))[1:-1],
        plain.replace("\n", '\\n" +\n    "'),
        plain.replace("\n", "\n// "),
        armoured.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"),
        f"{begin}\n{line}\n{line}",
        f"{begin}\n{line}\ntail=",
        f"{begin}\n" + f"{line}\n" * 5000 + line * 5000 + end,
    ]
    prose_mentions = [
        f"A key file starts with {begin} and then has many lines of text, which you must never share.",
        f"Copy all between {begin} and {end} into the form.",
        f"{begin}\nis what the first line should say\nand the last one is\n{end}",
    ]
    rows = [
        (doc_id, f"Before {text}\nand after.")
        for doc_id, text in enumerate(keys + prose_mentions)
    ]
    expected = [
        (doc_id, "Before [REDACTED]\nand after.") for doc_id in range(len(keys))
    ] + rows[len(keys) :]
    assert (
        sorted(
            map(
                tuple,
                redact_secrets(make_documents(spark, rows))
                .select("doc_id", "text")
                .collect(),
            )
        )
        == expected
    )


def test_empty_table(spark):
    assert find_secrets(make_documents(spark, [])).isEmpty()
