SELECT DISTINCT name, version FROM discoveries WHERE kind = 'software'
