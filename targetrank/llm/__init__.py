"""Text preprocessing for language-model training: filtering, deduplication, scoring, archiving and packing.

Every operator takes DataFrames and reads only the columns listed in its docstring, so additional columns
never collide with its internal ones. All operators handle edge cases the same way:

* null text is treated as an empty string;
* rows with a null id are dropped, since no result could reference them;
* rows are deduplicated by id, keeping the one with the greatest text;
* empty input produces an empty result with the same output schema;
* texts are never truncated, regardless of length.
"""
