"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and texts
  are never truncated.
* A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
  and carriage return.
* Other input columns are never read. They pass through operators that return their input rows,
  except that an added column overwrites an existing one of the same name.
* An empty input produces an empty result with the usual schema.
* Intermediate results are materialized under ``spark.checkpoint.dir``, and all randomness comes
  from hashing the data, so results are unaffected by executor loss or repartitioning.
"""
