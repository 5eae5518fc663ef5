"""All credentials in these tests are synthetic and randomly generated."""

import hashlib
import random
import string

import pytest
from pyspark.ml.feature import VectorAssembler

from tests.llm.support import physical_plan, prose, with_clashing_columns
from tests.support import assert_same_rows, collect_rows
from tillmark.llm import forest, secret_scan

WORDS = "apple river stone cloud window garden silver market letter orange bridge candle".split()
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def made_up_finding(seed):
    """Generate a synthetic labeled finding.

    False positives differ from secrets only by context, file path or use of dictionary words.
    """
    rng = random.Random(seed)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    words = rng.sample(WORDS, 4)
    gibberish = [
        "".join(rng.choices(string.ascii_lowercase, k=len(word))) for word in words
    ]
    value, before, path, is_secret = rng.choice(
        [
            (token, 'token = "', "src/app.py", True),
            ("_".join(gibberish), 'password = "', "src/app.py", True),
            (token, 'checksum = "', "src/app.py", False),
            (token, 'token = "', "tests/app.py", False),
            ("_".join(words), 'password = "', "src/app.py", False),
        ]
    )
    return value, before, '"', path, is_secret


def create_files_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, path string, text string")


@pytest.fixture(scope="module")
def dictionary(spark):
    corpus = create_files_df(spark, [(1, "", " ".join(WORDS * 5 + ["rare"]))])
    return secret_scan.build_corpus_dictionary(corpus)


@pytest.fixture(scope="module")
def scanner(spark, dictionary):
    edge_cases = [
        (None, "", "", "", True),
        ("", "", "", "", True),
        ("x", None, None, None, None),
    ]
    findings = spark.createDataFrame(
        [*map(made_up_finding, range(1200)), *edge_cases], FINDING_SCHEMA
    )
    return secret_scan.train_scanner(findings, dictionary, max_training_rows=1000)


def test_dictionary_contains_only_frequent_words(dictionary):
    assert_same_rows(dictionary, [(word,) for word in WORDS])


def test_forest_sql_matches_model_predictions(spark):
    df = spark.range(500).selectExpr("sin(id) / 1e5 AS a", "cos(id * 3) AS b")
    df = df.selectExpr("*", "double(a * b > 0) AS label")
    model = forest.fit_forest(df, ["a", "b"], "label")
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    scored = model.transform(assembler.transform(df))
    max_error_expr = f"max(abs(prediction - {forest.forest_to_sql(model, ['a', 'b'])}))"
    assert scored.selectExpr(max_error_expr).first()[0] < 1e-12


def test_classifies_held_out_findings(spark, scanner, no_broadcasts):
    cases = [made_up_finding(seed) for seed in range(5000, 5300)]
    rows = [
        (n, path, f"é {before}{value}{after}")
        for n, (value, before, after, path, _) in enumerate(cases)
    ]
    scanned = scanner.scan(create_files_df(spark, rows))
    assert "Python" not in physical_plan(scanned)
    findings = sorted(scanned.collect())
    matched_values = [
        text[row.start : row.stop] for row, (*_, text) in zip(findings, rows)
    ]
    assert matched_values == [case[0] for case in cases]
    assert sum(
        row.is_secret == case[-1] for row, case in zip(findings, cases)
    ) >= 0.97 * len(cases)


def test_scans_and_redacts_edge_case_rows(spark, scanner):
    secret = "q7Rk2Zp9Lw4Xc8Vb1Nm6Ty3H"
    checksum = "h5Gd0Fs2Aj8Kl3Qw7Er9Ui4B"
    long_text = f'{prose(1, 100_000)} checksum = "{checksum}"\ntoken = "{secret}"'
    rows = [
        (1, None, long_text),
        (1, None, long_text),
        (None, "a.py", f'token = "{secret}"'),
        (2, "b", None),
    ]
    files = create_files_df(spark, [*rows, (3, "c", "")])
    files = with_clashing_columns(files, "key value score secrets")

    findings = scanner.scan(files).select(
        "doc_id", "start", "value_sha256", "is_secret"
    )
    expected = [
        (1, long_text.index(checksum), checksum),
        (1, long_text.index(secret), secret),
        (None, 9, secret),
    ]
    assert_same_rows(
        findings,
        [
            (*location, hashlib.sha256(v.encode()).hexdigest(), v == secret)
            for *location, v in expected
        ],
    )
    assert_same_rows(
        scanner.redact(files),
        [
            (*row[:2], row.text and row.text.replace(secret, "[SECRET]"), *row[3:])
            for row in files.collect()
        ],
    )


def test_handles_empty_scan_input_and_training_data(spark, scanner, dictionary):
    assert collect_rows(scanner.scan(create_files_df(spark, []))) == []
    untrained = secret_scan.train_scanner(
        spark.createDataFrame([], FINDING_SCHEMA), dictionary
    )
    assert (
        untrained.scan(create_files_df(spark, [(1, "a", "key=abcdefgh")]))
        .first()
        .is_secret
    )
