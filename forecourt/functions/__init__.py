"""Column expressions for scraped text. All use Spark built-in functions and run in the JVM."""
