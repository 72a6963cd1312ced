"""Training-corpus preparation: filters, duplicate removal, mixing and tokenising at corpus scale.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a corpus folder. Nothing outside this package imports it.
"""
