"""The star schema: cleansing, eight dimensions and four fact tables."""
