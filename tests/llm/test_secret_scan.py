"""Tests for the CRF (checked against brute-force decoding) and the secret scanner. All credentials are fake."""

import random
import string
from itertools import product

import numpy as np
import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_dicts, collect_sorted_tuples
from wakeline.llm import crf
from wakeline.llm.secret_scan import fit_tagger, scan_for_secrets

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(
            spark, ((n, random_text(n, 40).capitalize() + ".") for n in range(500))
        )
    )


def detect_secrets(spark, tagger, texts):
    rows = collect_dicts(
        scan_for_secrets(documents(spark, enumerate(texts)), tagger).orderBy("doc_id")
    )
    return [
        [(s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]]
        for text, row in zip(texts, rows)
    ]


def test_crf_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    for _ in range(200):
        model = crf.LinearChainCRF(
            rng.normal([1.5, 0, 0], 1, (6, 3)), rng.normal(0, 1, (3, 3))
        )
        features = rng.integers(6, size=(2, 7))
        lengths = np.array([4, 1, 2])

        def brute_force_decode(scores, model=model):
            def score_path(path):
                return (
                    scores[range(len(path)), path].sum()
                    + model.transitions[(crf.OUTSIDE, *path[:-1]), path].sum()
                )

            return (
                max(product(crf.TAGS, repeat=len(scores)), key=score_path),
                score_path,
            )

        decoded = np.split(model.decode(features, lengths), [4, 5])
        for tags, (best_path, score_path) in zip(
            decoded, map(brute_force_decode, np.split(model.scores(features), [4, 5]))
        ):
            assert score_path(tuple(tags)) == pytest.approx(score_path(best_path))


def test_crf_training_learns_tag_transitions():
    features = np.array([[0, 2, 1, 2, 2, 0] * 30])
    tags = np.array([0, 0, 1, 2, 2, 0] * 30)
    model = crf.train(features, tags, np.full(30, 6), size=3)
    assert model.decode(np.array([[2, 2, 1, 2, 0, 2]]), np.array([6])).tolist() == [
        0,
        0,
        1,
        2,
        0,
        0,
    ]


def test_regex_patterns_match_expected_spans(spark, tagger):
    cases = {
        "🙂 PassWord : 'abcd1234' end": [("assign", "PassWord : 'abcd1234")],
        "apikey=seven77 api_key=a+b/c_d.e=f-": [("assign", "api_key=a+b/c_d.e=f-")],
        "secret=token=abcdefgh": [("assign", "secret=token=abcdefgh")],
        "token\t=abcdefgh to\N{KELVIN SIGN}en=abcdefgh": [],
        f'token = "{HEX}"': [("assign", f'token = "{HEX}'), ("hex", HEX)],
        f"x{HEX}0y {HEX[1:]} {HEX.upper()}": [("hex", f"{HEX}0")],
        "AKIA0123456789AB AKIA0123456789A": [("access", "AKIA0123456789AB")],
    }
    regex_spans = [
        [span for span in spans if span[0] != "tagged"]
        for spans in detect_secrets(spark, tagger, list(cases))
    ]
    assert regex_spans == list(cases.values())


def test_tagger_detects_secrets_missed_by_regex_patterns(spark, tagger):
    rng = random.Random("held out")
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=36))
        for _ in range(90)
    ]
    secrets = [prefix + key for prefix, key in zip(["", "ghp_", "sk-"] * 30, keys)]
    contexts = ["Authorization: Bearer", "use", "AUTH ="]
    texts = [
        f"{random_text(n, 9)} {contexts[n // 30]} {secret} {random_text(-n, 9)}"
        for n, secret in enumerate(secrets)
    ]
    exact_matches = [
        spans == [("tagged", secret)]
        for spans, secret in zip(detect_secrets(spark, tagger, texts), secrets)
    ]
    assert np.mean(exact_matches) >= 0.95


def test_tagger_has_no_false_positives_on_benign_text(spark, tagger):
    texts = [random_text(f"clean {n}", 300) for n in range(30)]
    texts += [
        "+1 (555) 555-0100 on 2026-03-02",
        "timeout = 36000000\nhost: 192.0.2.17",
        "the password is required",
    ]
    assert detect_secrets(spark, tagger, texts) == [[]] * len(texts)


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{random_text('long', 200_000)} {HEX}"
    rows = [
        (1, None),
        (2, ""),
        (3, "\n=\n"),
        (None, HEX),
        (4, HEX),
        (4, HEX),
        (5, long_text),
    ]
    findings_df = scan_for_secrets(documents(spark, rows), tagger).select(
        "doc_id", "spans.start"
    )
    assert collect_sorted_tuples(findings_df) == [
        (None, [0]),
        (1, []),
        (2, []),
        (3, []),
        (4, [0]),
        (4, [0]),
        (5, [len(long_text) - 32]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_for_secrets(documents(spark, [])).isEmpty()
