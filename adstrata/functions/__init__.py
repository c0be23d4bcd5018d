"""Column expressions, and the small numpy helpers that run inside Arrow tasks."""
