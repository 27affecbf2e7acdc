"""wordloom: Spark jobs for large, nested, multilingual dictionary data.

Entries (one per word, language, part of speech and etymology) carry nested
inflected forms, senses and word relations. The package turns them into word
forms, tag inventories, grammatical features, definitions, samples, word
graphs, JSON stores and publishable tables, as DataFrame transformations built
from Spark's own expressions.
"""

__version__ = "0.1.0"
