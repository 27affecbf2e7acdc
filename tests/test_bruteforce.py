"""Jobs without a SQL statement, checked against plain-Python versions on small tables."""

from __future__ import annotations

import collections

import pytest
from bruteforce import (
    carries_all, combo, definition, features, first_deliveries, in_scope, load,
    ordered_hits, parse_line, profiles, word_forms,
)
from compare import norm
from datasets import data_dir

from wordloom.plans import capture, inventory, profiles as profile_jobs, quality, word_forms as wf_jobs

SCALES = ["sf0.001", "odd"]


def _rows(df, *cols):
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_grammatical_features(spark, scale):
    root = data_dir(scale)
    cats = load(root, "tag_categories")
    want = collections.Counter()
    for e, i, f in word_forms(load(root, "lex_entries")):
        tags = f["tags"] if f else None
        feats = {c["category"]: ordered_hits(tags, set(c["tags"] or [])) for c in cats}
        want[norm((e["entry_id"], i, f["form"] if f else None, feats))] += 1
    got = _rows(wf_jobs.grammatical_features(spark, root), "entry_id", "form_idx", "form", "features")
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_pos_features_and_combo(spark, scale):
    root = data_dir(scale)
    prof = profiles(load(root, "tag_sets"), load(root, "tag_categories"))
    want_f, want_c = collections.Counter(), collections.Counter()
    for e, i, f in word_forms(load(root, "lex_entries")):
        tags = f["tags"] if f else None
        p = prof.get((e["lang"], e["pos"]))
        want_f[norm((e["entry_id"], i, features(tags, p)))] += 1
        want_c[norm((e["entry_id"], i, combo(tags, p)))] += 1
    assert _rows(profile_jobs.pos_features(spark, root), "entry_id", "form_idx", "features") == want_f
    assert _rows(profile_jobs.combined_tags(spark, root), "entry_id", "form_idx", "combo") == want_c


@pytest.mark.parametrize("scale", SCALES)
def test_paradigm_table(spark, scale):
    root = data_dir(scale)
    prof = profiles(load(root, "tag_sets"), load(root, "tag_categories"))
    want = collections.Counter()
    for e in load(root, "lex_entries"):
        p = prof.get((e["lang"], e["pos"]))
        slots = {}
        for f in e["forms"] or []:
            if f is None or f["form"] is None:
                continue
            k = combo(f["tags"], p)
            if k:
                slots.setdefault(k, set()).add(f["form"])
        if slots:
            want[norm((e["entry_id"], {k: sorted(v) for k, v in slots.items()}))] += 1
    assert _rows(profile_jobs.paradigm_table(spark, root), "entry_id", "slots") == want


@pytest.mark.parametrize("scale", SCALES)
def test_publish_flashcards(spark, scale):
    root = data_dir(scale)
    rules = load(root, "capture_rules")
    want = collections.Counter()
    for e in load(root, "lex_entries"):
        back = definition(e)
        if not back:
            continue
        slots = {}
        for r in rules:
            if not in_scope(r, e):
                continue
            for f in e["forms"] or []:
                if f is not None and f["form"] is not None and carries_all(r["required_tags"], f["tags"]):
                    slots.setdefault(r["rule_name"], set()).add(f["form"])
        want[norm((e["entry_id"], e["word"], back, {k: sorted(v) for k, v in slots.items()}))] += 1
    got = _rows(capture.publish_flashcards(spark, root), "entry_id", "front", "back", "slots")
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_load_word_forms_db(spark, scale):
    import datetime

    root = data_dir(scale)
    as_of = datetime.datetime(2026, 12, 31, 0, 0)
    keys = collections.Counter()
    forms = []
    for e in load(root, "lex_entries"):
        for f in e["forms"] or []:
            f = f or {}
            k = (e["entry_id"], e["word"], e["pos"], f.get("form"))
            keys[k] += 1
            forms.append((k, f))
    want = collections.Counter()
    for k, f in forms:
        if None in k or keys[k] > 1:
            continue
        hn = f.get("head_nr")
        want[norm(k + (None if hn is None else str(hn), f.get("ipa"), f.get("roman"), f.get("source"),
                       f.get("tags"), as_of, as_of))] += 1
    got = quality.load_word_forms_db(spark, root, as_of=as_of)
    assert _rows(got, *got.columns) == want


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_profiles(spark, scale):
    root = data_dir(scale)
    entries = load(root, "lex_entries")
    exact = collections.defaultdict(set)
    counts = collections.defaultdict(list)
    for e in entries:
        for f in e["forms"] or []:
            if f is not None and f["form"] is not None:
                exact[e["lang"]].add(f["form"])
        counts[(e["lang"], e["pos"])].append(len(e["forms"] or []))
    got = {r["lang"]: r["distinct_forms"] for r in quality.approx_distinct_forms(spark, root).collect()}
    assert set(got) == set(exact)
    for lang, forms in exact.items():
        assert abs(got[lang] - len(forms)) <= 0.05 * len(forms) + 1
    for r in quality.form_count_quantiles(spark, root).collect():
        c = sorted(counts[(r["lang"], r["pos"])])
        n = len(c)
        assert r["n_entries"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(c) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_preview_case_forms(spark, scale):
    root = data_dir(scale)
    case = next(c["tags"] for c in load(root, "tag_categories") if c["category"] == "case")
    rows = []
    for e, i, f in word_forms(load(root, "lex_entries")):
        tags = f["tags"] if f else None
        hits = ordered_hits(tags, set(case))
        if hits:
            rows.append((e["lang"], e["entry_id"], i, e, f, hits))
    rows.sort(key=lambda r: (r[0], r[1], r[2]))

    def cut(s):
        return s if s is None or len(s) <= 100 else s[:97] + "..."

    def text(a):
        return None if a is None else "[" + ", ".join("NULL" if x is None else x for x in a) + "]"

    want = [(r[1], r[2], cut(r[3]["word"]), cut(r[3]["lang"]), cut(r[3]["pos"]), cut(r[4]["form"]),
             cut(text(r[4]["tags"])), cut(text(r[5]))) for r in rows[:500]]
    got = wf_jobs.preview_case_forms(spark, root).collect()
    assert collections.Counter(tuple(r) for r in got) == collections.Counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_text_columns(spark, scale):
    import unicodedata

    root = data_dir(scale)

    def n(s):
        return None if s is None else unicodedata.normalize("NFC", s).strip()

    want = collections.Counter((e["entry_id"], n(e["word"]), n(e["lang"]), n(e["pos"])) for e in load(root, "lex_entries"))
    got = quality.normalize_text_columns(spark, root)
    assert _rows(got, "entry_id", "word", "lang", "pos") == want


@pytest.mark.parametrize("scale", SCALES)
def test_suggest_tag_categories(spark, scale):
    root = data_dir(scale)
    cats = load(root, "tag_categories")
    known = {t for c in cats for t in (c["tags"] or [])}
    votes, carriers = collections.defaultdict(collections.Counter), collections.Counter()
    for _, _, f in word_forms(load(root, "lex_entries")):
        if not f or not f["tags"]:
            continue
        tags = {t for t in f["tags"] if t is not None}
        unknown = tags - known
        hit = [(i, c["category"]) for i, c in enumerate(cats) if tags & set(c["tags"] or [])]
        for u in unknown:
            carriers[u] += 1
            for h in hit:
                votes[u][h] += 1
    want = {}
    for u, n in carriers.items():
        if votes[u]:
            (i, name), v = min(votes[u].items(), key=lambda kv: (-kv[1], kv[0][0]))
            want[u] = (name, v, n)
        else:
            want[u] = (None, 0, n)
    got = {r["tag"]: (r["suggested_category"], r["votes"], r["n_forms"])
           for r in inventory.suggest_tag_categories(spark, root).collect()}
    assert got == want


# Dump lines -------------------------------------------------------------


def _dump(root):
    lines = load(root, "dump_lines")
    first = first_deliveries(lines)
    parsed = {k: (r, *parse_line(r["line"])) for k, r in first.items()}
    return lines, parsed


def _as_json_value(v):
    """Stored values compare to parsed JSON with absent struct fields as NULL."""
    if isinstance(v, list):
        return [_as_json_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _as_json_value(x) for k, x in v.items() if x is not None}
    return v

