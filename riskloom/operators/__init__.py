"""DataFrame-to-DataFrame transformations. They take no paths and publish no output.

Operators that rank a large group or measure a lookup table's size run that step eagerly and
materialise its result in the shared checkpoint directory.
"""
