"""Column expressions and type rules. Everything here compiles to built-in Spark functions."""
