"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as empty, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not read pass through. An input column whose name matches an
  output column (case-insensitively) is overwritten; no other names are reserved.
- Intermediate results are written to the shared checkpoint directory, so they survive executor loss.
"""
