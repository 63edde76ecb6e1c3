/* Any amount of Unicode white space. */ '[\t-\r\x{85}\p{Z}]*'
