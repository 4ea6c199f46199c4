"""Column functions: percentages, rounding rules, labels and period bounds."""
