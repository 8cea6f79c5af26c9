"""Column expressions using built-in Spark functions. All work with ANSI mode on or off."""
