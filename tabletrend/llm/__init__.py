"""Operators that prepare a text corpus for training language models.

Nothing else in tabletrend imports this package. Unless an operator documents otherwise:

- it reads only the columns it documents, so other columns may have any name;
- null text is treated as an empty string, and each text is loaded in full, so it must fit in a task's memory;
- rows with a null id are dropped, and rows that share an id are deduplicated, keeping the text that
  sorts first;
- empty input produces an empty result.
"""
