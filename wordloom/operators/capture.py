"""User capture rules: named picks of forms by scope and required tags.

Rules are a small, fixed-size vocabulary. Each rule
becomes its own expression in the plan (its scope as a plain comparison, its
required tags as constant ``array_contains`` tests), and each entry row is
matched against them: no join, no shuffle, no per-rule lambda, and a hot
language or part of speech costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.sources.vocab import read_vocabulary

EMPTY_SLOTS = "map<string,array<string>>"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_name: str
    language: str | None
    part_of_speech: str | None
    required: tuple[str, ...]


def load_rules(rules: DataFrame) -> list[Rule]:
    """The capture rules in ``rule_id`` order."""
    rows = read_vocabulary(rules.select("rule_id", "rule_name", "language", "part_of_speech", "required_tags"))
    out = [
        Rule(r["rule_id"], r["rule_name"], r["language"], r["part_of_speech"],
             tuple(dict.fromkeys(t for t in (r["required_tags"] or []) if t is not None)))
        for r in rows
    ]
    return sorted(out, key=lambda r: r.rule_id)


def in_scope(rule: Rule, lang: Column, pos: Column) -> Column:
    """The entry is in the rule's language and part of speech (NULL in the rule means any)."""
    cond = F.lit(True)
    if rule.language is not None:
        cond = cond & (lang == F.lit(rule.language))
    if rule.part_of_speech is not None:
        cond = cond & (pos == F.lit(rule.part_of_speech))
    return F.coalesce(cond, F.lit(False))


def carries_all(rule: Rule, tags: Column) -> Column:
    """Every required tag is among ``tags`` (exact); no required tag matches NULL tags too."""
    cond = F.lit(True)
    for t in rule.required:
        cond = cond & F.coalesce(F.array_contains(tags, F.lit(t)), F.lit(False))
    return cond


def matching_rules(rules: list[Rule], lang: Column, pos: Column, form: Column, tags: Column) -> Column:
    """``array<struct<rule_id, rule_name>>`` of the rules (in rule order) that pick a form.

    A NULL form matches no rule.
    """
    hits = [
        F.when(in_scope(r, lang, pos) & form.isNotNull() & carries_all(r, tags),
               F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                        F.lit(r.rule_name).cast("string").alias("rule_name")))
        for r in rules
    ]
    if not hits:
        return F.array().cast("array<struct<rule_id:bigint,rule_name:string>>")
    return F.array_compact(F.array(*hits))


def _picks(rule: Rule):
    def pick(f: Column) -> Column:
        return f["form"].isNotNull() & carries_all(rule, f["tags"])
    return pick


def rule_slots(rules: list[Rule], lang: Column, pos: Column, forms: Column) -> Column:
    """``map<rule_name, array<form>>``: per rule name, the distinct forms it picks, sorted.

    Rules sharing a name pool their forms; names without a picked form are
    left out (``{}`` when no rule picks anything). A rule out of the entry's
    scope is skipped without looking at the forms.
    """
    by_name: dict[str, list[Rule]] = {}
    for r in rules:
        by_name.setdefault(r.rule_name, []).append(r)
    entries = []
    for name, group in by_name.items():
        picks = [
            F.when(in_scope(r, lang, pos), F.transform(
                F.filter(forms, _picks(r)),
                lambda f: f["form"],
            ))
            for r in group
        ]
        merged = F.array_sort(F.array_distinct(F.flatten(F.array_compact(F.array(*picks)))))
        entries.append(F.struct(F.lit(name).alias("key"), merged.alias("value")))
    if not entries:
        return F.create_map().cast(EMPTY_SLOTS)
    kept = F.filter(F.array(*entries), lambda e: F.size(e["value"]) > 0)
    return F.coalesce(F.map_from_entries(kept), F.create_map().cast(EMPTY_SLOTS))
