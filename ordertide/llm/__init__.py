"""Operators that prepare a text corpus for training language models.

| Module         | Purpose                                                  |
| -------------- | -------------------------------------------------------- |
| `pii`          | Detect and redact PII                                    |
| `bpe`          | Encode texts as byte-level BPE tokens, and decode them   |
| `jaccard_join` | Cluster near-duplicate documents                         |
| `toxicity`     | Score texts across several toxicity categories           |
| `line_dedup`   | Remove near-duplicate lines, keeping the first           |
| `quality`      | Learn and apply interpretable quality filter rules       |
| `pivot_search` | Run maximum inner product search over vectors            |
| `url_filter`   | Allow or block URLs                                      |
| `language`     | Identify a text's language                               |
| `mixing`       | Mix sources to target weights                            |

Unless documented otherwise, an operator preserves all input rows and columns and adds its own output columns,
overwriting any input column with the same name. Null text is treated as empty, and empty input yields empty output.
`queries` applies the operators to a folder of tables.
"""
