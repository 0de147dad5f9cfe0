"""Test session configuration handling when operators run concurrently."""

from contextvars import copy_context

from tablecontext.llm.steps import working_tables

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_last_block_to_exit_restores_session_conf(spark, configure):
    def get_conf_values():
        return spark.conf.get(SHUFFLE_CLEANUP_CONF), spark.conf.get(
            ARROW_BATCH_BYTES_CONF
        )

    configure({SHUFFLE_CLEANUP_CONF: "false", ARROW_BATCH_BYTES_CONF: "3000"})
    first_block = working_tables(spark, 1000)
    second_block = working_tables(spark, 2000)
    # Run each block in its own context to simulate separate threads.
    first_context = copy_context()
    second_context = copy_context()
    first_context.run(first_block.__enter__)
    second_context.run(second_block.__enter__)
    first_context.run(first_block.__exit__, None, None, None)
    assert get_conf_values() == ("true", "2000")
    second_context.run(second_block.__exit__, None, None, None)
    assert get_conf_values() == ("false", "3000")
