"""Properties over generated entries: unnesting counts, classification subsets, definitions."""

from __future__ import annotations

from builders import entries_df
from bruteforce import definition
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordloom.operators import senses
from wordloom.operators.forms import form_tag_rows, word_forms
from wordloom.operators.taxonomy import categorize

TAGS = st.sampled_from(["nominative", "plural", "Plural", "form-of", "rare", " padded", "x"])
TAG_LISTS = st.none() | st.lists(st.none() | TAGS, max_size=4)
FORM = st.none() | st.fixed_dictionaries({"form": st.none() | st.text(max_size=5), "tags": TAG_LISTS})
SENSE = st.none() | st.fixed_dictionaries({
    "glosses": st.none() | st.lists(st.none() | st.text(max_size=5), max_size=3),
    "tags": TAG_LISTS,
})
ENTRIES = st.lists(
    st.fixed_dictionaries({
        "word": st.none() | st.text(max_size=4),
        "lang": st.sampled_from(["A", "B"]),
        "pos": st.sampled_from(["noun", "verb"]),
        "forms": st.none() | st.lists(FORM, max_size=4),
        "senses": st.none() | st.lists(SENSE, max_size=3),
    }),
    min_size=1, max_size=6,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ENTRIES)
def test_unnesting_and_definitions(spark, rows):
    rows = [dict(r, entry_id=i) for i, r in enumerate(rows)]
    entries = entries_df(spark, rows)
    forms = word_forms(entries)
    assert forms.count() == sum(max(1, len(r["forms"] or [])) for r in rows)
    tag_rows = form_tag_rows(forms).count()
    assert tag_rows == sum(
        max(1, len((f or {}).get("tags") or [])) if r["forms"] else 1
        for r in rows for f in (r["forms"] or [None])
    )
    classified = categorize(forms, [("case", ["nominative"]), ("number", ["plural"])]).collect()
    for c in classified:
        for name in ("case", "number"):
            if c["tags"] is None:
                assert c[name] is None
            else:
                assert set(c[name]) <= set(t for t in c["tags"] if t is not None)
    got = {r["entry_id"]: r["filtered_glosses"] for r in senses.definitions(entries).collect()}
    want = {r["entry_id"]: definition(r) for r in rows if definition(r) is not None}
    assert got == want
