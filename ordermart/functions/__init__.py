"""Column -> Column expressions: calendar, money, delivery rules, text and geometry."""
