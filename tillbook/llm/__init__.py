"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take DataFrames and read only the columns they specify, so extra columns never cause name collisions.
Nothing else in Tillbook depends on this package.
"""
