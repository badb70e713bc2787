"""Question similarity search that avoids all-pairs scoring."""
