"""Jobs that bring published tables up to date with a newer dump, row by row.

A dump changes few entries, and what is published of an entry follows from its own row. So
only the changed and the new entries are compared, as they were and as they are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.capture import load_rules
from wordloom.operators.changes import change_set
from wordloom.operators.merge import updated_entries
from wordloom.operators.quality import DB_FORM_KEY, checked_word_forms
from wordloom.plans.capture import flashcards, write_cards
from wordloom.plans.dump import DEFAULT_AS_OF, dump_update
from wordloom.session import fresh_dir
from wordloom.sources.tables import read_capture_rules


def sync_word_forms_db(spark: SparkSession, root: str, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the relational table ``word_forms`` that the newest dump inserts, updates or deletes.

    Applying the actions to the table that ``load_word_forms_db`` makes of the stored entries gives the one for the
    merged entries.
    """
    found = dump_update(spark, root)
    before, after = (
        checked_word_forms(entries).where("reason is null").drop("reason")
        for entries in (found.before(), updated_entries(found.updates, found.incoming, as_of))
    )
    return change_set(before, after, DB_FORM_KEY)


def flashcard_updates(spark: SparkSession, root: str, as_of: datetime.datetime = DEFAULT_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Flashcards that the newest dump adds, changes or removes, to import only these.

    ``change`` is new, changed or removed. Also written as one CSV file per language.
    """
    found = dump_update(spark, root)
    rules = load_rules(read_capture_rules(spark, root))
    before, after = flashcards(found.before(), rules), flashcards(updated_entries(found.updates, found.incoming, as_of), rules)
    names = F.create_map(*map(F.lit, ("insert", "new", "update", "changed", "delete", "removed")))
    changes = change_set(before, after, ["entry_id"], compare=["back", "slots"])
    return write_cards(changes.withColumn("change", names[F.col("action")]).drop("action"), out or fresh_dir(spark, "flashcard_updates"))
