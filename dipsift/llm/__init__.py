"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Documents have `doc_id` and `text` columns. Operators that
return documents pass other columns through, unless an output column of the same name replaces them.
"""
