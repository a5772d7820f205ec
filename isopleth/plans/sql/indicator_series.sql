SELECT * FROM forests
