"""Data mining: market basket analysis, duplicate member detection and trade area clustering."""
