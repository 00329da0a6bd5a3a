"""Operators that turn a web corpus into training data for language models.

Nothing else in tallyhouse depends on this package. All operators follow these conventions:

* Null text is treated as empty, and texts are never truncated.
* Each row is a separate document, including duplicate rows and rows without an id.
* Other columns are passed through, unless an output column of the same name replaces them.
* An empty input produces an empty result with the usual schema.
"""
