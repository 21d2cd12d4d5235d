"""Reading feeds and exports, and publishing tables."""
