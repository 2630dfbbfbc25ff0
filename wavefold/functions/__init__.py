"""Column expressions that use only Spark built-in functions and behave the same with ANSI mode on or off."""
