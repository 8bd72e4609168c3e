"""Column functions: time parts, whole-second rounding and text helpers."""
