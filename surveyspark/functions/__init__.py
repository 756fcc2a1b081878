"""Column-to-Column functions: casts, recoders and text helpers."""
