{{_pattern_scaled}}
