"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take and return DataFrames, and follow these conventions:

- A document table has `doc_id` and `text`; some operators also read `lang` and `source`. All are nullable.
- Extra columns never affect an operator. Columns added by an operator overwrite input columns of the same name.
- An empty input produces an empty result with the usual schema.
- Texts are read in full. A task processes a few megabytes of text at a time, or a single text if that is larger.
  To enforce this, `spark.sql.execution.arrow.maxBytesPerBatch` is lowered unless the session has already set it.
- Reused intermediate results are materialized in the session's shared folder, so they survive executor loss.
"""
