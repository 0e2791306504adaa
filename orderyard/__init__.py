"""orderyard: a retail order warehouse built as Spark DataFrame jobs.

Flat order and return feeds are typed and validated, normalized into keyed
tables with dense surrogate ids, reported on, extracted, and merged into a
partitioned star schema, once in full and then incrementally.
"""

DEFAULT_AS_OF = "2024-01-01 00:00:00"
INCREMENT_AS_OF = "2024-01-02 00:00:00"
