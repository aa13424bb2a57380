import json
import tracemalloc

import pyarrow as pa

from fairfold.functions import json_documents


def test_flattening_memory_does_not_grow_with_batch_size():
    fields = map(str.split, json_documents.NODE_FIELDS.split(","))
    node_type = pa.struct(
        [
            (name, pa.int32() if sql_type == "int" else pa.string())
            for name, sql_type in fields
        ]
    )

    def measure_peak_bytes(n_documents: int) -> int:
        batch = pa.record_batch(
            {
                "no": range(n_documents),
                "text": [json.dumps(list(range(99)))] * n_documents,
            }
        )
        tracemalloc.start()
        sizes = [
            len(nodes)
            for nodes in json_documents._iter_node_batches("text", node_type, [batch])
        ]
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert (
            sum(sizes) == 100 * n_documents
            and max(sizes) == json_documents.NODES_PER_BATCH
        )
        return peak

    assert measure_peak_bytes(1000) < 1.5 * measure_peak_bytes(250)
