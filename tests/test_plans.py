"""Physical plans: pruned scans, pushed filters, no shuffles where rows stay inside an entry."""

from __future__ import annotations

import contextlib
import io

from wordloom.operators import senses
from wordloom.operators.forms import word_forms
from wordloom.plans import capture, word_forms as wf_jobs
from wordloom.sources.tables import read_entries


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_case_forms_reads_only_form_and_tags(spark, small):
    text = plan(wf_jobs.case_forms(spark, small))
    assert "forms:array<struct<form:string,tags:array<string>>>" in text
    assert "Exchange" not in text
    assert "EvalPython" not in text


def test_verb_filter_reaches_the_scan(spark, small):
    text = plan(wf_jobs.verb_forms(spark, small))
    assert "PushedFilters" in text and "EqualTo(pos,verb)" in text
    assert "Exchange" not in text


def test_row_local_operators_do_not_shuffle(spark, small):
    entries = read_entries(spark, small)
    for df in (word_forms(entries), senses.definitions(entries), capture.capture_forms(spark, small)):
        assert "Exchange" not in plan(df)


def test_grammatical_features_is_one_projection(spark, small):
    text = plan(wf_jobs.grammatical_features(spark, small))
    assert "Exchange" not in text and "Join" not in text
