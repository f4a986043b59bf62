"""Text corpus preparation for language-model training: filtering, deduplication, scoring, packing and search.

Document tables have an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and null ids are preserved and sort last;
- each input row gets its own result, so duplicate rows produce duplicate results;
- extra columns may have any name, but are overwritten by a result column with the same name;
- empty input produces an empty result with the usual schema.
"""
