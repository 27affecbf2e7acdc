"""Unnesting an entry's inflection table into word forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.schemas import FORM_TYPE

FORM_FIELDS = tuple(f.name for f in FORM_TYPE.fields)
ENTRY_KEYS = ("entry_id", "word", "lang", "pos")


def word_forms(
    entries: DataFrame,
    fields: Sequence[str] = FORM_FIELDS,
    keep: Sequence[str] = ENTRY_KEYS,
) -> DataFrame:
    """One row per element of ``forms``, its position in ``form_idx`` (0-based).

    An entry whose ``forms`` is NULL or empty gives one row with ``form_idx``
    and the form fields NULL; a NULL element gives a row with its position and
    NULL fields. ``fields`` picks the form fields to keep: only those leaves
    are read from Parquet, since the explode works on ``arrays_zip`` of the
    chosen field paths rather than on the whole struct. No shuffle. A form
    field named like a kept entry column is prefixed with ``form_``.
    """
    zipped = F.arrays_zip(*[F.col("forms")[f].alias(f) for f in fields])
    exploded = entries.select(*keep, F.posexplode_outer(zipped).alias("form_idx", "_f"))
    names = {f: (f"form_{f}" if f in keep else f) for f in fields}
    return exploded.select(*keep, "form_idx", *[F.col("_f")[f].alias(names[f]) for f in fields])


def form_tag_rows(forms: DataFrame) -> DataFrame:
    """One row per word form and tag: ``tag_idx`` (0-based) and ``form_tag``.

    A form with NULL or empty tags gives one row with both NULL; a repeated
    tag gives two rows.
    """
    others = [c for c in forms.columns if c != "tags"]
    return forms.select(*others, F.posexplode_outer("tags").alias("tag_idx", "form_tag"))


def form_tags(entries: DataFrame, keep: Sequence[str] = ("lang", "pos")) -> DataFrame:
    """One row per form and distinct non-NULL tag of that form: ``keep`` columns plus ``tag``.

    A form carrying a tag twice counts once. Entries without forms and forms
    without tags give nothing.
    """
    per_form = entries.select(*keep, F.explode(F.col("forms")["tags"]).alias("_tags"))
    return per_form.select(
        *keep, F.explode(F.array_distinct(F.filter("_tags", lambda t: t.isNotNull()))).alias("tag")
    )
