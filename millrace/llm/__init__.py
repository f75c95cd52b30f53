"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and tokenization.

All operators follow these conventions and document any additional behavior:

* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
* Documents are always processed whole. A task needs memory for about 1 MB of text, or for its longest document.
* An output column overwrites an input column of the same name. Unrelated input columns do not affect the result.
* Empty input produces an empty result with the usual schema.
* Results are independent of input partitioning, so reruns and task retries produce the same rows.
"""
