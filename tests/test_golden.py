"""Hand-written entries with results worked out by hand."""

from __future__ import annotations

from builders import GOLDEN, TAXONOMY, entries_df, taxonomy_df
from pyspark.sql import functions as F

from wordloom.functions.arrays import tags_in
from wordloom.operators import inventory, quality, sampling, senses
from wordloom.operators.forms import form_tag_rows, word_forms
from wordloom.operators.taxonomy import categorize, category_tags, load_taxonomy


def test_word_forms_keep_entries_without_forms(spark):
    forms = word_forms(entries_df(spark, GOLDEN))
    rows = forms.collect()
    assert len(rows) == 10
    empty = sorted(r["entry_id"] for r in rows if r["form"] is None)
    assert empty == [2, 5]
    assert all(r["form_idx"] is None for r in rows if r["entry_id"] in (2, 5))
    assert [r["form_idx"] for r in rows if r["entry_id"] == 1] == [0, 1, 2, 3]


def test_form_tag_rows(spark):
    rows = form_tag_rows(word_forms(entries_df(spark, GOLDEN))).collect()
    assert len(rows) == 13
    assert sum(1 for r in rows if r["form_tag"] is None) == 4


def test_tag_inventory(spark):
    inv = inventory.tag_inventory(entries_df(spark, GOLDEN)).collect()
    per = {}
    for r in inv:
        per[(r["lang"], r["pos"])] = per.get((r["lang"], r["pos"]), 0) + 1
    assert per == {("Russian", "noun"): 5, ("Finnish", "noun"): 2, ("German", "adj"): 1}


def test_categorize(spark):
    taxonomy = load_taxonomy(taxonomy_df(spark))
    assert [name for name, _ in taxonomy] == [name for name, _ in TAXONOMY]
    rows = {r["form"]: r for r in categorize(word_forms(entries_df(spark, GOLDEN)), taxonomy).collect()}
    dim = rows["столик"]
    assert dim["affect"] == dim["morphological_derivations"] == dim["variation"] == ["diminutive"]
    assert dim["case"] == []
    assert all(rows["talot"][name] is None for name, _ in TAXONOMY)
    assert all(rows["talo-"][name] == [] for name, _ in TAXONOMY)
    assert rows["schneller"]["case"] == rows["schneller"]["degree"] == ["comparative"]
    assert rows["talossa"]["number"] == ["singular"]


def test_categorize_rejects_name_clash(spark):
    import pytest

    with pytest.raises(ValueError):
        categorize(word_forms(entries_df(spark, GOLDEN)), [("form", ["x"])])


def test_case_filter(spark):
    case = category_tags(load_taxonomy(taxonomy_df(spark)), "case")
    forms = word_forms(entries_df(spark, GOLDEN)).where(F.size(tags_in("tags", case)) > 0)
    assert sorted(r["form"] for r in forms.collect()) == ["schneller", "talossa", "стол", "стол"]


def test_strata(spark):
    strata = sampling.stratum_fractions(sampling.entry_strata(entries_df(spark, GOLDEN)))
    rows = {r["stratum"]: r["n_rows"] for r in strata.collect()}
    assert len(rows) == 11
    assert rows["Russian/noun/singular"] == 2 and rows["Finnish/noun"] == 2
    assert sum(rows.values()) == 13


def test_sample_keeps_small_strata_whole(spark):
    from wordloom.plans.sampling import sample_rows

    entries = entries_df(spark, GOLDEN)
    fractions = sampling.stratum_fractions(sampling.entry_strata(entries), 30)
    sample = sampling.sample_strata(sample_rows(entries), fractions, 1, ["entry_id", "form_idx"])
    assert sample.count() == 13


def test_senses_and_definitions(spark):
    entries = entries_df(spark, GOLDEN)
    rows = senses.sense_rows(entries)
    assert rows.count() == 7
    assert senses.dictionary_senses(rows).count() == 5
    defs = {r["entry_id"]: r["filtered_glosses"] for r in senses.definitions(entries).collect()}
    assert defs == {1: "table\n\nfood###board", 3: "house", 4: "", 5: ""}


def test_key_violations(spark):
    forms = word_forms(entries_df(spark, GOLDEN), fields=("form",), keep=("entry_id", "word", "pos"))
    rows = quality.key_violations(forms).collect()
    dup = [r for r in rows if r["reason"] == "duplicate_key"]
    nulls = sorted(r["entry_id"] for r in rows if r["reason"] == "null_key")
    assert [(r["entry_id"], r["form"], r["n_rows"]) for r in dup] == [(1, "стол", 2)]
    assert nulls == [2, 5]


def test_word_tags(spark):
    from wordloom.operators.inventory import entry_tag_set

    entries = entries_df(spark, GOLDEN)
    got = {r["entry_id"]: r["t"] for r in entries.select("entry_id", F.array_sort(entry_tag_set("forms")).alias("t")).collect()}
    assert got[1] == ["accusative", "diminutive", "nominative", "romanization", "singular"]
    assert got[3] == ["inessive", "singular"]
    assert got[2] is None or got[2] == []


def test_exact_sample_sizes(spark, small):
    from collections import Counter

    from wordloom.plans.sampling import sample_rows
    from wordloom.sources.tables import read_entries

    entries = read_entries(spark, small)
    strata = sampling.entry_strata(entries)
    fractions = sampling.stratum_fractions(strata, 5)
    sizes = {r["stratum"]: r["n_rows"] for r in fractions.collect()}
    rows = sample_rows(entries)
    one = sampling.sample_strata_exact(rows, fractions, 5, 1, ["entry_id", "form_idx", "form_tag"])
    got = Counter(r["stratum"] for r in one.collect())
    assert got == Counter({s: min(5, n) for s, n in sizes.items()})
    again = sampling.sample_strata_exact(rows.repartition(5), fractions, 5, 1, ["entry_id", "form_idx", "form_tag"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, one.collect()))


def test_keep_tags_and_prefixed_fields(spark):
    entries = entries_df(spark, GOLDEN)
    defs = {r["entry_id"]: r["filtered_glosses"] for r in senses.definitions(entries, keep_tags=["genitive"]).collect()}
    assert defs[2] == "genitive of стол"
    forms = word_forms(entries, fields=("form", "source"), keep=("entry_id", "source"))
    assert "form_source" in forms.columns and "source" in forms.columns


def test_both_routes_to_definitions_agree(spark, small):
    from compare import spark_rows

    from wordloom.sources.tables import read_entries

    for entries in (entries_df(spark, GOLDEN), read_entries(spark, small)):
        assert spark_rows(senses.definitions_from_sense_rows(entries)) == spark_rows(senses.definitions(entries))


def test_default_sample_ignores_partitioning(spark, small):
    from wordloom.plans.sampling import sample_rows
    from wordloom.sources.tables import read_entries

    entries = read_entries(spark, small)
    fractions = sampling.stratum_fractions(sampling.entry_strata(entries), 3)
    a = sampling.sample_strata(sample_rows(entries), fractions, 1, ["entry_id", "form_idx"])
    b = sampling.sample_strata(sample_rows(entries.repartition(7)), fractions, 1, ["entry_id", "form_idx"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
