"""Column expressions: distances, opening hours, text rules and grid cells.

Every helper returns a native Spark ``Column`` so the work stays inside
whole-stage code generation.
"""
