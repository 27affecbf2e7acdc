"""Plain-Python statements of what the jobs compute, for small tables.

Rows are read with pyarrow and processed one by one, independently of Spark.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import os

import pyarrow.parquet as pq

RELATIONS = ("synonyms", "antonyms", "derived", "related")


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def word_forms(entries):
    """(entry, form_idx, form dict or None) per word form, one all-NULL row for entries without forms."""
    for e in entries:
        forms = e["forms"] or []
        if not forms:
            yield e, None, None
        for i, f in enumerate(forms):
            yield e, i, f


def ordered_hits(tags, allowed):
    if tags is None:
        return None
    out = []
    for t in tags:
        if t in allowed and t not in out:
            out.append(t)
    return out


def profiles(tag_sets, tag_categories):
    """{(lang, pos): [(position, category, relevant tags)]} in position order."""
    cats = {c["category"]: c["tags"] for c in tag_categories}
    acc = {}
    for r in tag_sets:
        if r["tag_category"] not in cats:
            continue
        key = (r["language"], r["part_of_speech"])
        d = acc.setdefault(key, {}).setdefault(r["tag_category"], {"pos": r["position"], "whole": False, "cap": set()})
        d["pos"] = min(d["pos"], r["position"])
        if r["tags_to_capture"] is None:
            d["whole"] = True
        else:
            d["cap"].update(r["tags_to_capture"])
    out = {}
    for key, cs in acc.items():
        lst = []
        for name, d in cs.items():
            tags = []
            for t in cats[name] or []:
                if t not in tags and (d["whole"] or t in d["cap"]):
                    tags.append(t)
            lst.append((d["pos"], name, tags))
        out[key] = sorted(lst)
    return out


def features(tags, prof):
    if prof is None:
        return {}
    return {name: ordered_hits(tags, set(rel)) for _, name, rel in prof}


def combo(tags, prof, sep="_"):
    if tags is None or prof is None:
        return None
    first = {}
    for p, _, rel in prof:
        for t in rel:
            first[t] = min(first.get(t, p), p)
    seen, keyed = [], []
    for i, t in enumerate(tags):
        if t is None or t in seen:
            continue
        seen.append(t)
        if t in first:
            keyed.append((first[t], len(seen), t))
    return sep.join(t for _, _, t in sorted(keyed))


def carries_all(required, tags):
    if not required:
        return True
    if tags is None:
        return False
    return all(t in tags for t in required)


def in_scope(rule, e):
    return (rule["language"] is None or rule["language"] == e["lang"]) and (
        rule["part_of_speech"] is None or rule["part_of_speech"] == e["pos"])


def definition(e):
    senses = e["senses"]
    if not senses:
        return ""
    kept = [s for s in senses if s is None or not (s["tags"] and "form-of" in s["tags"])]
    if not kept:
        return None
    texts = []
    for s in kept:
        g = s["glosses"] if s is not None else None
        if g is None:
            continue
        texts.append("###".join(x for x in g if x is not None))
    return "\n\n".join(texts)


# Dump lines -------------------------------------------------------------

STRING_FIELDS = ("word", "lang", "lang_code", "pos", "original_title", "source", "etymology_text")


def _is_str_list(v):
    return v is None or (isinstance(v, list) and all(x is None or isinstance(x, str) for x in v))


def _is_int(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _is_str(v):
    return v is None or isinstance(v, str)


def _objs(v, check):
    if v is None:
        return True
    if not isinstance(v, list):
        return False
    return all(x is None or (isinstance(x, dict) and check(x)) for x in v)


def _form_ok(f):
    return (all(_is_str(f.get(k)) for k in ("form", "ipa", "roman", "source")) and _is_int(f.get("head_nr"))
            and _is_str_list(f.get("tags")) and _is_str_list(f.get("raw_tags"))
            and (f.get("ruby") is None or (isinstance(f["ruby"], list) and all(_is_str_list(x) for x in f["ruby"]))))


def _sense_ok(s):
    return (_is_str_list(s.get("glosses")) and _is_str_list(s.get("tags"))
            and _objs(s.get("form_of"), lambda x: _is_str(x.get("word")))
            and _objs(s.get("examples"), lambda x: _is_str(x.get("text")) and _is_str(x.get("english"))))


def parse_line(line: str):
    """('blank' | 'invalid' | 'valid', parsed dict or None)."""
    if line.strip() == "":
        return "blank", None
    try:
        o = json.loads(line)
    except ValueError:
        return "invalid", None
    if not isinstance(o, dict):
        return "invalid", None
    ok = (all(_is_str(o.get(k)) for k in STRING_FIELDS) and _is_int(o.get("etymology_number"))
          and _objs(o.get("forms"), _form_ok) and _objs(o.get("senses"), _sense_ok)
          and all(_objs(o.get(c), lambda x: _is_str(x.get("word")) and _is_str_list(x.get("tags"))) for c in RELATIONS)
          and _is_str_list(o.get("categories")))
    return ("valid", o) if ok else ("invalid", None)


def first_deliveries(lines):
    best = {}
    for r in lines:
        k = (r["file_name"], r["line_no"])
        if k not in best or (r["arrived_at"], r["line"]) < (best[k]["arrived_at"], best[k]["line"]):
            best[k] = r
    return best


def dump_date(file_name):
    return datetime.datetime.strptime(file_name.split("/")[1], "%Y%m%d").date()


def md5_hex(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()
